-- uses: warehouse_checks
SELECT *, CASE model
    WHEN 'stage_matches' THEN (SELECT count(*) FROM match_feed)
    WHEN 'stage_player_stats' THEN (SELECT count(*) FROM player_feed)
    WHEN 'stage_lineups' THEN (SELECT count(*) FROM lineup_feed)
    WHEN 'team_matches' THEN (SELECT 2 * count(*) FROM match_feed) END AS rows_written
FROM warehouse_checks
