-- uses: appearance_rows, lineup_rows
SELECT league, season, match_day, canonical_team AS team, player AS player_name, minutes_played AS "minutes", goals,
    CASE WHEN isfinite(xg) THEN xg END AS xg,
    coalesce(listings, 0) AS lineup_rows, started, sub_in, shots_on_target, fouls_committed
FROM appearance_rows
LEFT JOIN (
    SELECT league, season, match_day, canonical_team, player_key,
        count(*) AS listings,
        bool_or(player_position IS DISTINCT FROM 'Substitute') AS started,
        max(coalesce(sub_in, 0)) AS sub_in,
        max(coalesce(shots_on_target, 0)) AS shots_on_target,
        max(coalesce(fouls_committed, 0)) AS fouls_committed
    FROM lineup_rows
    GROUP BY ALL
) USING (league, season, match_day, canonical_team, player_key)
