-- Every spelling of a team in any table, in lower case and without accents or outer white space.
WITH spellings AS (
    SELECT unnest([home_team, away_team]) AS raw_name FROM match_feed
    UNION SELECT unnest([home_team, away_team]) FROM match_refetch
    UNION SELECT unnest([home_team, away_team]) FROM match_list
    UNION SELECT team FROM player_feed
    UNION SELECT team FROM lineup_feed
    UNION SELECT team FROM event_feed
    UNION SELECT team FROM club_ratings
    UNION SELECT showcase_team FROM leagues
    UNION SELECT unnest([alias_name, canonical_name]) FROM team_aliases
),
unaccented AS (
    SELECT raw_name, array_to_string(list_transform(
        string_split(lower(raw_name), ''),
        lambda letter: CASE WHEN regexp_matches(letter, '\p{Latin}|\p{M}') THEN strip_accents(letter) ELSE letter END
    ), '') AS name
    FROM spellings
    WHERE raw_name IS NOT NULL
)
SELECT raw_name, regexp_replace(
    translate(
        replace(replace(replace(replace(name, 'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe'), 'þ', 'th'),
        'øđłı–‘’“”' || chr(160), 'odli-''''"" '
    ),
    '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'
) AS name
FROM unaccented
