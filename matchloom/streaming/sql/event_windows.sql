-- uses: flagged_events, team_names
SELECT match_id, canonical_name AS team, match_period, (floor(match_minute / 15) * 15)::INT AS window_start,
    count(*) AS event_count,
    count(*) FILTER (WHERE is_pressure) AS pressures,
    count(*) FILTER (WHERE is_pressed_pass) AS under_pressure_passes,
    count(*) FILTER (WHERE is_progressive_carry) AS progressive_carries
FROM (SELECT DISTINCT ON (event_id) * FROM flagged_events) AS e JOIN team_names ON e.team = raw_name
WHERE match_period IS NOT NULL AND match_minute IS NOT NULL
GROUP BY match_id, canonical_name, match_period, window_start
