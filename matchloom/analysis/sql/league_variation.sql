-- uses: winning_profiles
SELECT league,
    sum(matches)::BIGINT AS win_matches,
    round(avg(avg_xg_for)::DECIMAL(38, 10), 3)::DOUBLE AS avg_xg_for,
    round(avg(avg_ppda)::DECIMAL(38, 10), 3)::DOUBLE AS avg_ppda,
    round(avg(avg_xg_diff)::DECIMAL(38, 10), 3)::DOUBLE AS avg_xg_diff,
    round(avg(avg_deep_completions)::DECIMAL(38, 10), 1)::DOUBLE AS avg_deep,
    round(avg(avg_goals_scored)::DECIMAL(38, 10), 3)::DOUBLE AS avg_goals
FROM winning_profiles
WHERE match_result = 'win'
GROUP BY league
