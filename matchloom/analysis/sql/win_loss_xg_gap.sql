-- uses: league_profiles
SELECT season,
    sum(sample_size)::BIGINT AS sides,
    avg(avg_xg_for) FILTER (WHERE match_result = 'win') AS win_xg,
    avg(avg_xg_for) FILTER (WHERE match_result = 'loss') AS loss_xg,
    CASE WHEN loss_xg = 0 THEN 0 ELSE 100 * (win_xg - loss_xg) / loss_xg END AS gap_pct
FROM league_profiles
GROUP BY season
HAVING bool_or(match_result = 'win') AND bool_or(match_result = 'loss')
