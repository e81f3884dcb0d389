-- uses: fetched_matches
WITH versions AS (
    SELECT league, season, "date"::DATE AS match_date, home_team, away_team, refetched,
        CASE sign(home_score - away_score) WHEN 1 THEN 3 WHEN 0 THEN 1 ELSE 0 END AS home_points,
        CASE sign(away_score - home_score) WHEN 1 THEN 3 WHEN 0 THEN 1 ELSE 0 END AS away_points,
        [
            away_deep_completions, away_score, away_np_xg, away_ppda, away_xg,
            home_deep_completions, home_score, home_np_xg, home_ppda, home_xg
        ] AS measures
    FROM fetched_matches SEMI JOIN match_refetch USING (league, season)
),
fixtures AS (
    SELECT league, season, match_date, home_team, away_team,
        count(*) FILTER (WHERE NOT refetched) AS old_rows, count(*) FILTER (WHERE refetched) AS new_rows,
        list_sort(list(DISTINCT measures) FILTER (WHERE NOT refetched)) AS olds,
        list_sort(list(DISTINCT measures) FILTER (WHERE refetched)) AS news,
        sum(if(refetched, home_points, -home_points))::BIGINT AS home_points_change,
        sum(if(refetched, away_points, -away_points))::BIGINT AS away_points_change
    FROM versions GROUP BY ALL
)
SELECT league, season, match_date, home_team, away_team,
    CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'revised' END AS change_type,
    old_rows, new_rows,
    CASE WHEN old_rows > 0 AND new_rows > 0 THEN coalesce(array_to_string(list_filter(
        [
            'away_deep', 'away_goals', 'away_np_xg', 'away_ppda', 'away_xg',
            'home_deep', 'home_goals', 'home_np_xg', 'home_ppda', 'home_xg'
        ],
        lambda measure, i: list_sort(list_distinct([[m[i]] FOR m IN olds]))
            IS DISTINCT FROM list_sort(list_distinct([[m[i]] FOR m IN news]))
    ), ','), '') END AS changed_columns,
    home_points_change, away_points_change
FROM fixtures
WHERE olds IS DISTINCT FROM news
