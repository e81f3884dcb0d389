-- uses: league_profiles
SELECT * FROM (
    SELECT league, season,
        CASE WHEN xg > 0 THEN least(100, greatest(0, 100 * (xg - 0.5) / 1.5)) END AS xg_created,
        CASE WHEN conversion > 0 THEN least(100, greatest(0, 100 * (conversion - 0.7) / 0.8)) END AS finishing,
        CASE WHEN press > 0 THEN least(100, greatest(0, 100 * (press - 0.6) / 1.4)) END AS pressing,
        CASE WHEN deep > 0 THEN least(100, greatest(0, 100 * (deep - 4) / 12)) END AS territorial,
        CASE WHEN solidity > 0 THEN least(100, greatest(0, 100 * (solidity - 0.4) / 1.1)) END AS defensive
    FROM (
        SELECT league, season, avg_xg_for AS xg, avg_goals_scored / nullif(avg_xg_for, 0) AS conversion,
            10 / nullif(avg_ppda, 0) AS press, avg_deep_completions AS deep, 1 / nullif(avg_xg_against, 0) AS solidity
        FROM league_profiles
        WHERE match_result = 'win'
    )
)
WHERE list_count([xg_created, finishing, pressing, territorial, defensive]) >= 3
