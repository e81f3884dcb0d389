-- Each team's win percentage against each of its three predictors.
-- uses: team_conversion, top_scorer_share
SELECT league, season, team,
    unnest(['total_xg', 'conversion_rate', 'top_scorer_pct']) AS predictor,
    unnest([total_xg_for, conversion_rate, top_scorer_pct]) AS x,
    100 * team_conversion.win_rate AS y
FROM team_conversion LEFT JOIN top_scorer_share USING (team, league, season)
