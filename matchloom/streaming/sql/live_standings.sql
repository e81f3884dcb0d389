-- uses: league_standings
SELECT team, league, season, matches_played, wins, draws, losses, points, goals_for, goals_against,
    total_xg_for, win_rate
FROM league_standings
WHERE team IS NOT NULL
