-- Every player of the lineup and player feeds in each slice, with the name in plain, lower-case Latin letters.
WITH listed AS (
    SELECT 'lineup_feed' AS feed, league, season, player FROM lineup_feed
    UNION SELECT 'player_feed', league, season, player FROM player_feed
),
-- The Latin letters that are more than a letter with an accent, and the Russian alphabet, with their spellings.
alphabet AS (
    SELECT map(
        string_split('ß æ œ ø đ ł þ ı а б в г д е ё ж з и й к л м н о п р с т у ф х ц ч ш щ ъ ы ь э ю я', ' '),
        string_split(
            $$ss ae oe o d l th i a b v g d e io zh z i i k l m n o p r s t u f kh ts ch sh shch ' y ' e iu ia$$, ' '
        )
    ) AS spellings
),
unaccented AS (
    SELECT *, list_transform(
        string_split(translate(lower(player), '–‘’“”' || chr(160), $$-''"" $$), ''),
        lambda letter: CASE WHEN regexp_matches(letter, '\p{Latin}|\p{M}') THEN strip_accents(letter) ELSE letter END
    ) AS letters
    FROM listed
)
SELECT feed, league, season, player, regexp_replace(
    array_to_string(list_transform(letters, lambda letter: coalesce(spellings[letter], letter)), ''),
    '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'
) AS latin_name
FROM unaccented, alphabet
