-- uses: fit_points
WITH featured AS (SELECT league FROM leagues WHERE featured),
latest AS (SELECT coalesce(max(season), '2023') AS season FROM league_standings SEMI JOIN featured USING (league)),
points AS (SELECT * FROM fit_points SEMI JOIN featured USING (league) SEMI JOIN latest USING (season)),
fits AS (
    SELECT predictor,
        CASE
            WHEN count(x) < 3 THEN NULL
            WHEN count(DISTINCT y) FILTER (WHERE x IS NOT NULL) = 1 THEN 0
            WHEN count(DISTINCT x) > 1 THEN round_even(round(1000 * regr_r2(y, x), 7), 0) / 1000
        END AS r_squared
    FROM points
    GROUP BY predictor
)
SELECT season,
    (SELECT count(*) FROM points WHERE predictor = 'total_xg') AS teams,
    (SELECT median(x) FROM points WHERE predictor = 'total_xg') AS median_xg,
    (SELECT r_squared FROM fits WHERE predictor = 'total_xg') AS r2_xg,
    (SELECT r_squared FROM fits WHERE predictor = 'conversion_rate') AS r2_conversion,
    (SELECT r_squared FROM fits WHERE predictor = 'top_scorer_pct') AS r2_top_scorer
FROM latest
