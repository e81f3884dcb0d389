-- uses: league_standings
SELECT team, league, season, total_xg_for,
    round((total_xg_for - total_xg_against)::DECIMAL(38, 10), 2)::DOUBLE AS xg_differential,
    wins, losses, win_rate, goals_for, goals_against
FROM league_standings
WHERE team IN (SELECT canonical_name FROM leagues JOIN team_names ON showcase_team = raw_name)
ORDER BY total_xg_for NULLS LAST, team, league, season
LIMIT 6
