-- uses: win_rate_fits
SELECT season, predictor, point_no, low + point_no * (high - low) / (n - 1) AS x, intercept + slope * x AS y
FROM (
    SELECT *, if(predictor = 'top_scorer_pct', 100, 60) AS n, unnest(range(n)) AS point_no
    FROM win_rate_fits
    JOIN (SELECT season, predictor, min(x) AS low, max(x) AS high FROM fit_points GROUP BY ALL)
        USING (season, predictor)
    WHERE slope IS NOT NULL
)
