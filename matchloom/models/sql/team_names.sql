-- Every spelling of a team in any feed, with its canonical name.
-- uses: folded_names
SELECT raw_name, coalesce(canonical_name, name) AS canonical_name, alias_name IS NOT NULL AS aliased
FROM folded_names LEFT JOIN team_aliases ON name = alias_name
