-- uses: fit_points
SELECT season, predictor, count(x) AS n_points,
    CASE WHEN count(x) >= 3 AND count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(x) >= 3 AND count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
    CASE
        WHEN count(x) < 3 THEN NULL
        WHEN count(DISTINCT y) FILTER (WHERE x IS NOT NULL) = 1 THEN 0
        WHEN count(DISTINCT x) > 1 THEN round_even(round(1000 * regr_r2(y, x), 7), 0) / 1000
    END AS r_squared
FROM fit_points
GROUP BY season, predictor
