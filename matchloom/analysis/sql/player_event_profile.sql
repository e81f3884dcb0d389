-- uses: flagged_events, team_names
SELECT *,
    pressures / nullif(sum(pressures) OVER (PARTITION BY team), 0) AS pressure_share,
    rank() OVER (PARTITION BY team ORDER BY pressures DESC) AS pressure_rank
FROM (
    SELECT canonical_name AS team, player,
        count(DISTINCT match_id) AS matches,
        count(*) AS event_count,
        count(*) FILTER (WHERE is_pressure) AS pressures,
        count(*) FILTER (WHERE is_pressure AND counterpress) AS counterpresses,
        count(*) FILTER (WHERE is_pressed_pass) AS under_pressure_passes,
        count(*) FILTER (WHERE is_progressive_carry) AS progressive_carries
    FROM (SELECT DISTINCT ON (event_id) * FROM flagged_events) AS e JOIN team_names ON e.team = raw_name
    WHERE player IS NOT NULL
    GROUP BY canonical_name, player
)
