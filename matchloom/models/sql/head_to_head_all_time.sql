-- uses: pair_sides
SELECT team_a, team_b,
    count(*) AS matches_played,
    count(*) FILTER (WHERE a_goals > b_goals) AS team_a_wins,
    count(*) FILTER (WHERE drawn) AS draws,
    count(*) FILTER (WHERE a_goals < b_goals) AS team_b_wins,
    sum(a_goals)::BIGINT AS team_a_goals,
    sum(b_goals)::BIGINT AS team_b_goals,
    round(avg(a_xg)::DECIMAL(38, 10), 3)::DOUBLE AS team_a_avg_xg,
    round(avg(b_xg)::DECIMAL(38, 10), 3)::DOUBLE AS team_b_avg_xg,
    max(match_date) AS last_meeting
FROM pair_sides
WHERE is_home
GROUP BY team_a, team_b
