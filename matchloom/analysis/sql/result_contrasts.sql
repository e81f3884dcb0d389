-- uses: winning_profiles
SELECT match_result, metric,
    round(avg(own)::DECIMAL(38, 10), 2)::DOUBLE AS own_value,
    round(avg(other)::DECIMAL(38, 10), 2)::DOUBLE AS opponent_value,
    round(if(metric = 'territory', avg(own) - avg(other), avg(gap))::DECIMAL(38, 10), 2)::DOUBLE AS difference,
    count(*) AS sample_size
FROM (
    SELECT match_result,
        unnest(['pressing', 'xg', 'territory']) AS metric,
        unnest([avg_ppda, avg_xg_for, avg_deep_completions]) AS own,
        unnest([avg_opponent_ppda, avg_xg_against, avg_opponent_deep_completions]) AS other,
        unnest([avg_ppda_diff, avg_xg_diff, NULL]) AS gap
    FROM winning_profiles
)
GROUP BY match_result, metric
