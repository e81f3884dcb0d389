-- uses: flagged_events, team_names
SELECT match_id, match_date, home.canonical_name AS home_team, away.canonical_name AS away_team,
    count(*) FILTER (WHERE team = m.home_team AND is_pressure) AS home_pressures,
    count(*) FILTER (WHERE team = m.away_team AND is_pressure) AS away_pressures,
    count(*) FILTER (WHERE team = m.home_team AND is_pressed_pass) AS home_under_pressure_passes,
    count(*) FILTER (WHERE team = m.away_team AND is_pressed_pass) AS away_under_pressure_passes,
    count(*) FILTER (WHERE team = m.home_team AND is_progressive_carry) AS home_progressive_carries,
    count(*) FILTER (WHERE team = m.away_team AND is_progressive_carry) AS away_progressive_carries,
    league, season
FROM flagged_events
JOIN event_coverage USING (league, season)
JOIN match_list AS m USING (match_id, competition_id, season_id)
LEFT JOIN team_names AS home ON m.home_team = home.raw_name
LEFT JOIN team_names AS away ON m.away_team = away.raw_name
WHERE team IS NOT NULL AND (is_pressure OR is_pressed_pass OR is_progressive_carry)
GROUP BY match_id, match_date, home.canonical_name, away.canonical_name, league, season
