-- Each club's means over its seasons, as decimals so that equal means compare equal.
-- uses: league_standings
SELECT team, league,
    avg(total_xg_for)::DECIMAL(38, 10) AS xg_for,
    avg(total_xg_against)::DECIMAL(38, 10) AS xg_against,
    (avg(total_xg_for) - avg(total_xg_against))::DECIMAL(38, 10) AS xg_gap,
    avg(avg_ppda)::DECIMAL(38, 10) AS ppda,
    avg(win_rate)::DECIMAL(38, 10) AS wins,
    (avg(goals_for) / nullif(avg(total_xg_for), 0))::DECIMAL(38, 10) AS finishing,
    round(avg(win_rate)::DECIMAL(38, 10), 3)::DOUBLE AS avg_win_rate,
    round(avg(points)::DECIMAL(38, 10), 0)::DOUBLE AS avg_points
FROM league_standings
WHERE team IS NOT NULL
GROUP BY team, league
