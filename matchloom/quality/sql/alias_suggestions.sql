-- uses: team_matches, lineup_rows
WITH listed AS (
    SELECT DISTINCT league, season, game, match_day, canonical_team AS team
    FROM lineup_rows
    WHERE game IS NOT NULL AND canonical_team IS NOT NULL
),
support AS (
    SELECT DISTINCT u.league, u.season, u.game, u.team AS unknown_name, m.opponent AS candidate
    FROM (SELECT * FROM listed ANTI JOIN team_matches USING (league, season, team)) AS u
    JOIN listed AS other
        ON other.league = u.league AND other.season = u.season AND other.game = u.game AND other.team <> u.team
    JOIN team_matches AS m
        ON m.league = u.league AND m.season = u.season AND m.match_date::VARCHAR = u.match_day AND m.team = other.team
    WHERE m.opponent IS NOT NULL
)
SELECT league, unknown_name, first(candidate ORDER BY games DESC, candidate) AS suggested_name,
    max(games) AS votes, count(*) AS candidates
FROM (SELECT league, unknown_name, candidate, count(*) AS games FROM support GROUP BY ALL)
GROUP BY league, unknown_name
