-- uses: team_matches
SELECT league, metric, count(won) AS n_wins, count(lost) AS n_losses, avg(won) AS win_mean, avg(lost) AS loss_mean,
    CASE WHEN n_wins >= 2 AND n_losses >= 2 AND count(DISTINCT won) + count(DISTINCT lost) > 2 THEN
        (win_mean - loss_mean)
        / sqrt(((n_wins - 1) * var_samp(won) + (n_losses - 1) * var_samp(lost)) / (n_wins + n_losses - 2))
    END AS effect_size
FROM (
    SELECT league, metric, if(match_result = 'win', value, NULL) AS won, if(match_result = 'loss', value, NULL) AS lost
    FROM (
        SELECT league, match_result,
            unnest(['xg_for', 'np_xg_for', 'xg_diff', 'ppda', 'deep_completions', 'goals_scored']) AS metric,
            unnest([xg_for, np_xg_for, xg_diff, ppda, deep_completions, goals_scored]) AS value
        FROM team_matches
    )
)
GROUP BY league, metric
