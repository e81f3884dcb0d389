-- uses: pair_sides
SELECT team_a, team_b, league, season,
    count(*) AS matches_played,
    count(*) FILTER (WHERE a_goals > b_goals) AS team_a_wins,
    count(*) FILTER (WHERE drawn) AS draws,
    count(*) FILTER (WHERE a_goals < b_goals) AS team_b_wins,
    sum(a_goals)::BIGINT AS team_a_goals,
    sum(b_goals)::BIGINT AS team_b_goals,
    team_a_goals - team_b_goals AS team_a_goal_difference,
    round(avg(a_xg)::DECIMAL(38, 10), 3)::DOUBLE AS team_a_avg_xg,
    round(avg(b_xg)::DECIMAL(38, 10), 3)::DOUBLE AS team_b_avg_xg,
    round((team_a_wins / count(*))::DECIMAL(38, 10), 3)::DOUBLE AS team_a_win_rate,
    round((team_b_wins / count(*))::DECIMAL(38, 10), 3)::DOUBLE AS team_b_win_rate
FROM pair_sides
GROUP BY team_a, team_b, league, season
