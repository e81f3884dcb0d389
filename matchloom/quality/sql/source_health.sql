-- uses: expected_slices, rating_history
SELECT league, season, match_rows, player_rows, lineup_rows, coalesce(ratings, 0) AS rating_rows,
    CASE WHEN match_rows = 0 THEN 'FAIL' WHEN match_rows >= 100 AND player_rows >= 3000 THEN 'PASS' ELSE 'WARN' END
        AS xg_status,
    CASE WHEN lineup_rows = 0 THEN 'FAIL' WHEN lineup_rows >= 5000 THEN 'PASS' ELSE 'WARN' END AS lineup_status,
    if(rating_rows = 0, 'FAIL', 'PASS') AS rating_status,
    xg_status = 'PASS' AND lineup_status = 'PASS' AND rating_status = 'PASS' AS all_pass
FROM expected_slices
JOIN team_names ON showcase_team = raw_name
LEFT JOIN (SELECT team, count(*) AS ratings FROM rating_history GROUP BY team) ON canonical_name = team
