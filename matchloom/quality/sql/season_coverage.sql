SELECT league, competition_name, len(theirs) AS provider_seasons, len(list_intersect(theirs, ours)) AS shared_seasons,
    list_filter(theirs, lambda y: list_contains(ours, y)) AS shared,
    list_filter(theirs, lambda y: NOT list_contains(ours, y)) AS provider_only,
    list_filter(ours, lambda y: NOT list_contains(theirs, y)) AS ours_only
FROM (
    SELECT league, competition_name, range(2014, 2025)::VARCHAR[] AS ours,
        list_sort(list_distinct(list(trim(split_part(season_name, '/', 1), ' ')))) AS theirs
    FROM leagues LEFT JOIN competitions USING (competition_name)
    GROUP BY league, competition_name
)
