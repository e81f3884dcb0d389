-- uses: conform_matches, refetched_matches
SELECT * FROM refetched_matches
UNION ALL SELECT * FROM conform_matches ANTI JOIN refetched_matches USING (league, season)
