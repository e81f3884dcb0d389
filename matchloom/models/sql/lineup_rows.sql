-- The lineup feed with what it joins on, and with its numbers parsed.
-- uses: team_names
SELECT league, season, game, player, team, player_position, is_home,
    split_part(game, ' ', 1) AS match_day, canonical_name AS canonical_team,
    regexp_replace(lower(player), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS player_key,
    try_cast(trunc(try_cast(regexp_extract(
        COLUMNS(['formation_place', 'sub_in', 'sub_out', 'shots_on_target', 'fouls_committed', 'fouls_suffered',
            'offsides', 'saves', 'goals_conceded', 'shots_faced', 'goal_assists']),
        '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
    ) AS DOUBLE)) AS BIGINT)
FROM lineup_feed LEFT JOIN team_names ON team = raw_name
