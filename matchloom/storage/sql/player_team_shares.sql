-- uses: player_performance, league_standings
SELECT player_name, team, league, season, total_goals, total_xg,
    total_goals / nullif(goals_for, 0) AS goal_share, total_xg / nullif(total_xg_for, 0) AS xg_share, points, win_rate
FROM player_performance JOIN league_standings USING (team, league, season)
