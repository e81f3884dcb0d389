-- The player feed with what it joins on.
-- uses: team_names
SELECT player_feed.*, left(game, 10) AS match_day, canonical_name AS canonical_team,
    regexp_replace(lower(player), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS player_key
FROM player_feed LEFT JOIN team_names ON team = raw_name
