-- uses: team_names
WITH names AS (
    SELECT league, season, from_matches, unnest(['raw', 'canonical']) AS spelling,
        unnest([raw_name, canonical_name]) AS name
    FROM (
        SELECT league, season, true AS from_matches, unnest([home_team, away_team]) AS raw_name FROM match_feed
        UNION SELECT league, season, false, team FROM lineup_feed
    ) LEFT JOIN team_names USING (raw_name)
),
lists AS (
    SELECT league, season, spelling,
        list_sort(list_distinct(list(name) FILTER (WHERE from_matches))) AS played,
        list_distinct(list(name) FILTER (WHERE NOT from_matches)) AS listed
    FROM names
    GROUP BY league, season, spelling
    HAVING count(DISTINCT from_matches) = 2
)
SELECT league, season, spelling, len(played) AS match_teams, len(listed) AS lineup_teams,
    len(list_intersect(played, listed)) AS shared_teams,
    coalesce(100 * shared_teams / nullif(match_teams, 0), 0) AS overlap_pct,
    overlap_pct >= 80 AS consistent,
    if(consistent, [], list_filter(played, lambda team: NOT list_contains(listed, team))[:10]) AS missing_names
FROM lists
