-- uses: matches_with_event_metrics
SELECT league, CASE WHEN result = 'draw' THEN 'draw' WHEN result = own_win THEN 'win' ELSE 'loss' END AS match_result,
    count(*) AS sides,
    avg(pressures) AS avg_pressures,
    avg(opponent_pressures) AS avg_opponent_pressures,
    avg(passes) AS avg_under_pressure_passes,
    avg(carries) AS avg_progressive_carries,
    avg(xg) AS avg_xg_for
FROM (
    SELECT league, result,
        unnest(['home_win', 'away_win']) AS own_win,
        unnest([home_pressures, away_pressures]) AS pressures,
        unnest([away_pressures, home_pressures]) AS opponent_pressures,
        unnest([home_under_pressure_passes, away_under_pressure_passes]) AS passes,
        unnest([home_progressive_carries, away_progressive_carries]) AS carries,
        unnest([home_xg, away_xg]) AS xg
    FROM matches_with_event_metrics
    WHERE match_id IS NOT NULL
)
GROUP BY ALL
