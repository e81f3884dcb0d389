-- uses: rating_history
SELECT feed, unit, count(*) AS row_count, min_rows::BIGINT AS min_rows, count(*) >= min_rows AS passed
FROM (
    SELECT 'match_feed' AS feed, league || '/' || season AS unit, 100 AS min_rows FROM match_feed
    UNION ALL SELECT 'player_feed', league || '/' || season, 3000 FROM player_feed
    UNION ALL SELECT 'lineup_feed', league || '/' || season, 5000 FROM lineup_feed
    UNION ALL SELECT 'club_ratings', team, 10 FROM rating_history
)
GROUP BY feed, unit, min_rows
