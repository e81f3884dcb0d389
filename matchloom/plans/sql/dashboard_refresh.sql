-- uses: winning_profiles
SELECT scope, sum(sides)::BIGINT AS sides,
    avg(xg) FILTER (WHERE match_result = 'win') AS win_xg,
    avg(xg) FILTER (WHERE match_result = 'loss') AS loss_xg,
    CASE WHEN loss_xg = 0 THEN 0 ELSE 100 * (win_xg - loss_xg) / loss_xg END AS gap_pct
FROM (
    SELECT scope, league, match_result, sum(matches) AS sides, avg(avg_xg_for) AS xg
    FROM winning_profiles
    JOIN leagues USING (league)
    JOIN (VALUES ('single', '2023'), ('last_five', '2019'), ('range', '2014')) AS scopes(scope, first_season)
        ON season BETWEEN first_season AND '2023'
    GROUP BY scope, league, match_result
)
GROUP BY scope
HAVING bool_or(match_result = 'win') AND bool_or(match_result = 'loss')
