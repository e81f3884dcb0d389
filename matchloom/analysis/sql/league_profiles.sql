-- uses: winning_profiles
SELECT *,
    round_even(round(10000 * (avg_goals_scored - avg_xg_for), 7), 0) / 10000 AS goals_xg_diff,
    round_even(round(1000 * avg_goals_scored / nullif(avg_xg_for, 0), 7), 0) / 1000 AS ratio,
    round_even(round(1000 * 10 / nullif(avg_ppda, 0), 7), 0) / 1000 AS intensity,
    coalesce(match_result = 'win' AND ratio > 1.2::DOUBLE, false) AS clinical
FROM (
    SELECT league, season, match_result,
        avg(avg_xg_for) AS avg_xg_for,
        avg(avg_xg_against) AS avg_xg_against,
        avg(avg_goals_scored) AS avg_goals_scored,
        avg(avg_goals_conceded) AS avg_goals_conceded,
        avg(avg_ppda) AS avg_ppda,
        avg(avg_opponent_ppda) AS avg_opponent_ppda,
        avg(avg_deep_completions) AS avg_deep_completions,
        avg(avg_np_xg_for) AS avg_np_xg_for,
        sum(matches)::BIGINT AS sample_size
    FROM winning_profiles
    GROUP BY league, season, match_result
)
