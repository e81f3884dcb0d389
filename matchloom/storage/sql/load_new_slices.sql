-- uses: conform_matches, refetched_matches
SELECT * FROM conform_matches
UNION ALL SELECT * FROM refetched_matches ANTI JOIN conform_matches USING (league, season)
