-- uses: flagged_events
SELECT match_id, team,
    count(*) FILTER (WHERE is_pressure) AS pressures,
    count(*) FILTER (WHERE is_pressed_pass) AS under_pressure_passes,
    count(*) FILTER (WHERE is_progressive_carry) AS progressive_carries
FROM flagged_events
WHERE team IS NOT NULL
GROUP BY match_id, team
HAVING pressures + under_pressure_passes + progressive_carries > 0
