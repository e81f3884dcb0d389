-- The rating feed with canonical teams and NaN as null.
-- uses: team_names
SELECT canonical_name AS team, CASE WHEN isfinite(elo) THEN elo END AS elo, valid_from
FROM club_ratings JOIN team_names ON club_ratings.team = raw_name
