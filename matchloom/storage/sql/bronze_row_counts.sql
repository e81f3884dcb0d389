SELECT source, table_name, league, season, count(*) AS row_count
FROM (
    SELECT 'xg' AS source, 'matches' AS table_name, league, season FROM match_feed
    UNION ALL SELECT 'xg', 'player_stats', league, season FROM player_feed
    UNION ALL SELECT 'lineup', 'lineups', league, season FROM lineup_feed
)
GROUP BY source, table_name, league, season
