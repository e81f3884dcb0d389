-- uses: stage_lineups, winning_matches, head_to_head_pairs, winning_profiles, player_performance
-- uses: tactical_analysis, team_comparison, head_to_head
SELECT layer, model, league, season, count(*) AS row_count
FROM (
    SELECT 'staging' AS layer, 'stage_matches' AS model, league, season FROM stage_matches
    UNION ALL SELECT 'staging', 'stage_player_stats', league, season FROM stage_player_stats
    UNION ALL SELECT 'staging', 'stage_lineups', league, season FROM stage_lineups
    UNION ALL SELECT 'intermediate', 'team_matches', league, season FROM team_matches
    UNION ALL SELECT 'intermediate', 'winning_matches', league, season FROM winning_matches
    UNION ALL SELECT 'intermediate', 'head_to_head_pairs', league, season FROM head_to_head_pairs
    UNION ALL SELECT 'marts', 'league_standings', league, season FROM league_standings
    UNION ALL SELECT 'marts', 'winning_profiles', league, season FROM winning_profiles
    UNION ALL SELECT 'marts', 'player_performance', league, season FROM player_performance
    UNION ALL SELECT 'marts', 'tactical_analysis', league, season FROM tactical_analysis
    UNION ALL SELECT 'marts', 'team_comparison', league, season FROM team_comparison
    UNION ALL SELECT 'marts', 'head_to_head', league, season FROM head_to_head
)
GROUP BY layer, model, league, season
