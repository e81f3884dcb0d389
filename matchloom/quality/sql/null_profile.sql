WITH cells AS (
    SELECT 'match_feed' AS feed, * FROM (
        SELECT league, season, [typeof(COLUMNS(* EXCLUDE (league, season))), COLUMNS(* EXCLUDE (league, season))::TEXT]
        FROM match_feed
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (league, season))))
    UNION ALL
    SELECT 'player_feed', * FROM (
        SELECT league, season, [typeof(COLUMNS(* EXCLUDE (league, season))), COLUMNS(* EXCLUDE (league, season))::TEXT]
        FROM player_feed
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (league, season))))
    UNION ALL
    SELECT 'lineup_feed', * FROM (
        SELECT league, season, [typeof(COLUMNS(* EXCLUDE (league, season))), COLUMNS(* EXCLUDE (league, season))::TEXT]
        FROM lineup_feed
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (league, season))))
)
SELECT feed, league, season, column_name, replace(lower(any_value(cell[1])), 'varchar', 'string') AS data_type,
    count(*) AS row_count,
    count(*) FILTER (WHERE cell[2] IS NULL OR (cell[1] = 'DOUBLE' AND cell[2] IN ('nan', '-nan', 'inf', '-inf')))
        AS null_count,
    100 * null_count / row_count AS null_pct,
    if(if(column_name = 'saves', null_pct > 80, null_pct < 5), 'ok', 'warn') AS status
FROM cells
GROUP BY feed, league, season, column_name
