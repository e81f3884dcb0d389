-- Compares every lineup player of a slice with every player of its player feed, and keeps the near ones.
-- uses: latin_player_names
WITH pairs AS (
    SELECT league, season, listed.player, listed.latin_name AS listed_name, known.player AS feed_player,
        known.latin_name, listed.latin_name[2] = '.' AS has_initial,
        if(has_initial, regexp_replace(known.latin_name, '^(.)[^ ]*', '\1.'), known.latin_name) AS other
    FROM latin_player_names AS listed JOIN latin_player_names AS known USING (league, season)
    WHERE listed.feed = 'lineup_feed' AND known.feed = 'player_feed'
        AND listed.latin_name <> '' AND known.latin_name <> ''
),
-- levenshtein counts bytes, so a pair with wider characters is first written with one byte for each of its letters.
single_bytes AS (SELECT string_agg(chr(code::INTEGER), '') AS codes FROM range(1, 128) AS bytes(code)),
lettered AS (
    SELECT *, if(
        strlen(listed_name || other) = length(listed_name || other), '',
        array_to_string(list_sort(list_distinct(string_split(listed_name || other, ''))), '')
    ) AS letters
    FROM pairs, single_bytes
)
SELECT league, season, player, listed_name, feed_player, latin_name,
    levenshtein(translate(listed_name, letters, codes), translate(other, letters, codes))::INTEGER AS edit_distance
FROM lettered
WHERE edit_distance <= if(has_initial, 1, 2)
