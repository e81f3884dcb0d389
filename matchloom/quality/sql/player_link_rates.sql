-- uses: fuzzy_player_links
SELECT league, season, count(*) AS lineup_names, count(edit_distance) AS linked,
    count(*) FILTER (edit_distance = 0 AND feed_player = lineup_player) AS as_spelled,
    count(*) FILTER (edit_distance = 0 AND feed_player <> lineup_player) AS once_cleaned,
    count(*) FILTER (edit_distance > 0) AS with_edits,
    count(*) FILTER (edit_distance > 0 AND candidates > 1) AS ambiguous,
    100 * linked / lineup_names AS link_rate
FROM fuzzy_player_links
GROUP BY league, season
