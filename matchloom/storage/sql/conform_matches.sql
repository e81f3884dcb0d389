-- uses: fetched_matches
SELECT * EXCLUDE (refetched, fetched_at, raw_home_team, raw_away_team) FROM fetched_matches WHERE NOT refetched
