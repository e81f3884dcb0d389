SELECT league, competition_name, competition_id, season_id, season_name,
    trim(split_part(season_name, '/', 1), ' ') AS start_year,
    coalesce(listed, -1) AS match_count,
    row_number() OVER (PARTITION BY league ORDER BY start_year DESC, season_id DESC, competition_id DESC) = 1
        AS is_latest,
    list_contains(range(2014, 2025)::VARCHAR[], start_year) AS loadable
FROM leagues
JOIN competitions USING (competition_name)
LEFT JOIN (SELECT competition_id, season_id, count(*) AS listed FROM match_list GROUP BY ALL)
    USING (competition_id, season_id)
