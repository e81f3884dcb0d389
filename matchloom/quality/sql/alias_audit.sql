-- uses: canonical_team_names, folded_names
WITH RECURSIVE walks(alias_name, reached, seen) AS (
    SELECT alias_name, alias_name, [alias_name] FROM team_aliases
    UNION ALL
    SELECT w.alias_name, a.canonical_name, list_append(seen, a.canonical_name)
    FROM walks AS w JOIN team_aliases AS a ON a.alias_name = reached
    WHERE NOT list_contains(seen, a.canonical_name)
),
ends AS (
    SELECT alias_name, reached AS final_name, len(seen) - 1 AS hops
    FROM walks
    WHERE reached NOT IN (SELECT alias_name FROM team_aliases WHERE alias_name <> canonical_name)
),
used AS (
    SELECT name AS alias_name, sum(occurrences) AS cells
    FROM canonical_team_names JOIN folded_names USING (raw_name)
    GROUP BY name
),
unclean AS (SELECT raw_name FROM folded_names WHERE name <> raw_name)
SELECT alias_name, canonical_name, final_name, hops, coalesce(cells, 0)::BIGINT AS uses,
    CASE WHEN hops IS NULL THEN 'cycle' WHEN hops > 1 THEN 'chain'
        WHEN alias_name IN (FROM unclean) OR canonical_name IN (FROM unclean) THEN 'unclean'
        WHEN cells IS NULL THEN 'unused' ELSE 'ok' END AS status
FROM team_aliases LEFT JOIN ends USING (alias_name) LEFT JOIN used USING (alias_name)
