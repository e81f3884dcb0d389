-- uses: team_conversion
SELECT *, median(total_xg_for) OVER (PARTITION BY season) AS median_xg,
    total_xg_for > median_xg AS high_volume,
    conversion_rate > 1 AS high_conversion
FROM team_conversion
