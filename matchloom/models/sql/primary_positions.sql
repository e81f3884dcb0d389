-- uses: stage_player_stats
SELECT player_name, team, league, season,
    sum(n)::BIGINT AS positioned_rows,
    first("position" ORDER BY n DESC, "position") AS primary_position
FROM (SELECT player_name, team, league, season, "position", count("position") AS n FROM stage_player_stats GROUP BY ALL)
GROUP BY player_name, team, league, season
