-- uses: lineup_rows
SELECT league, season,
    count(*) FILTER (WHERE player_position IS DISTINCT FROM 'Substitute') AS starters,
    count(*) FILTER (WHERE player_position = 'Substitute') AS substitutes,
    count(*) FILTER (WHERE player_position = 'Substitute' AND sub_in > 0) AS substitutes_used
FROM lineup_rows
GROUP BY league, season
