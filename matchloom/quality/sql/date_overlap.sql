SELECT league, season, len(played) AS match_dates, len(listed) AS lineup_dates,
    len(list_intersect(played, listed)) AS shared_dates,
    match_dates - shared_dates AS match_only,
    lineup_dates - shared_dates AS lineup_only,
    coalesce(100 * shared_dates / nullif(match_dates, 0), 0) AS overlap_pct,
    CASE WHEN overlap_pct >= 90 THEN 'VIABLE' WHEN overlap_pct >= 70 THEN 'PARTIAL' ELSE 'PROBLEMATIC' END AS verdict
FROM (SELECT league, season, list_distinct(list(strftime(kickoff, '%Y-%m-%d'))) AS played FROM match_feed GROUP BY ALL)
JOIN (SELECT league, season, list_distinct(list(split_part(game, ' ', 1))) AS listed FROM lineup_feed GROUP BY ALL)
    USING (league, season)
