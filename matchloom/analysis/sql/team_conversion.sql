-- uses: league_standings
SELECT team, league, season, total_xg_for, goals_for,
    round((goals_for / nullif(total_xg_for, 0))::DECIMAL(38, 10), 3)::DOUBLE AS conversion_rate,
    win_rate, points
FROM league_standings
WHERE team IS NOT NULL
