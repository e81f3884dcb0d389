SELECT league, season, column_name, count(missing) > 0 AS present, 100 * avg(missing::INT) AS null_pct
FROM (
    SELECT league, season,
        unnest(['event_type', 'press', 'under_pressure', 'counterpress', 'pass_length',
            'pass_progressive_distance', 'carry_progressive_distance']) AS column_name,
        unnest([event_type IS NULL, NULL, under_pressure IS NULL, counterpress IS NULL,
            isfinite(pass_length) IS NOT TRUE, NULL, NULL]) AS missing
    FROM event_feed
)
GROUP BY league, season, column_name
