-- uses: stage_matches, event_match_summary
SELECT m.match_date, m.home_team, m.away_team, m.league, m.season, result, home_xg, away_xg, match_id,
    home_pressures, away_pressures, home_under_pressure_passes, away_under_pressure_passes,
    home_progressive_carries, away_progressive_carries
FROM stage_matches AS m
LEFT JOIN (
    SELECT * FROM event_match_summary
    QUALIFY row_number() OVER (PARTITION BY match_date, home_team, away_team ORDER BY match_id, league, season) = 1
) AS s ON m.match_date::VARCHAR = s.match_date AND m.home_team = s.home_team AND m.away_team = s.away_team
