-- uses: team_names
WITH touches AS (
    SELECT league, season, canonical_name AS team, event_type, player AS passer,
        lead(player) OVER play AS receiver, lead(canonical_name) OVER play AS next_team
    FROM (SELECT DISTINCT ON (event_id) * FROM event_feed) AS e JOIN team_names ON e.team = raw_name
    WHERE match_period IS NOT NULL AND match_minute IS NOT NULL AND match_second IS NOT NULL
        AND event_type IN ('Pass', 'Carry', 'Reception', 'Recovery', 'Shot')
    WINDOW play AS (PARTITION BY match_id, match_period ORDER BY match_minute, match_second, event_id)
)
SELECT league, season, team, passer, receiver, count(*) AS passes
FROM touches
WHERE event_type = 'Pass' AND next_team = team AND receiver <> passer
GROUP BY ALL
