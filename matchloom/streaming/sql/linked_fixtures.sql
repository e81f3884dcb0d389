-- uses: match_links
SELECT DISTINCT league, season, match_day::DATE AS match_date, home_team, away_team FROM match_links WHERE linked
