-- uses: player_name_overlap
SELECT league, season, matches, linked_matches, 100 * linked_matches / matches AS match_rate,
    coalesce(played, 0) AS appearances,
    coalesce(played_linked, 0) AS linked_appearances,
    coalesce(100 * played_linked / played, 0) AS player_rate,
    coalesce(overlap_pct, 0) AS name_overlap_pct,
    match_rate >= 95 AND player_rate >= 90 AS passed
FROM (
    SELECT league, season, count(*) AS matches, count(*) FILTER (WHERE linked) AS linked_matches
    FROM match_links
    GROUP BY ALL
)
LEFT JOIN (
    SELECT league, season, count(*) AS played, count(*) FILTER (WHERE linked) AS played_linked
    FROM appearance_links
    GROUP BY ALL
) USING (league, season)
LEFT JOIN player_name_overlap USING (league, season)
