-- uses: latin_player_names, near_player_names
WITH sought AS (
    SELECT * FROM latin_player_names SEMI JOIN player_feed USING (league, season)
    WHERE feed = 'lineup_feed' AND player IS NOT NULL
)
SELECT league, season, player AS lineup_player, sought.latin_name, count(near.feed_player) AS candidates,
    first(near.feed_player ORDER BY near.edit_distance, near.feed_player) AS feed_player,
    min(near.edit_distance) AS edit_distance
FROM sought LEFT JOIN near_player_names AS near USING (league, season, player)
GROUP BY league, season, player, sought.latin_name
