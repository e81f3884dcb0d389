-- uses: winning_profiles
SELECT
    round((100 * (w.avg_xg_for / nullif(l.avg_xg_for, 0) - 1))::DECIMAL(38, 10), 1)::DOUBLE AS xg_for_pct_lift,
    round((100 * (w.avg_np_xg_for / nullif(l.avg_np_xg_for, 0) - 1))::DECIMAL(38, 10), 1)::DOUBLE AS np_xg_pct_lift,
    round((100 * (l.avg_ppda / nullif(w.avg_ppda, 0) - 1))::DECIMAL(38, 10), 1)::DOUBLE AS ppda_pct_better,
    round((100 * (w.avg_deep_completions / nullif(l.avg_deep_completions, 0) - 1))::DECIMAL(38, 10), 1)::DOUBLE
        AS deep_pct_lift,
    round((100 * (w.avg_goals_scored / nullif(l.avg_goals_scored, 0) - 1))::DECIMAL(38, 10), 1)::DOUBLE
        AS goals_pct_lift,
    w.avg_xg_for AS win_xg_for, l.avg_xg_for AS loss_xg_for, w.avg_ppda AS win_ppda, l.avg_ppda AS loss_ppda
FROM (SELECT max(COLUMNS('^avg_')) FROM winning_profiles WHERE match_result = 'win') AS w
POSITIONAL JOIN (SELECT max(COLUMNS('^avg_')) FROM winning_profiles WHERE match_result = 'loss') AS l
