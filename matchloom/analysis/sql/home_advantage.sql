-- uses: winning_profiles
SELECT match_result, is_home,
    sum(matches)::BIGINT AS total_matches,
    round(avg(avg_xg_for)::DECIMAL(38, 10), 3)::DOUBLE AS xg_for,
    round(avg(avg_ppda)::DECIMAL(38, 10), 3)::DOUBLE AS ppda,
    round(avg(avg_deep_completions)::DECIMAL(38, 10), 1)::DOUBLE AS deep_completions,
    round(avg(avg_goals_scored)::DECIMAL(38, 10), 3)::DOUBLE AS goals_scored
FROM winning_profiles
GROUP BY match_result, is_home
