-- Every match with the sides that have no lineup on its day.
-- uses: fetched_matches, lineup_rows
SELECT *, NOT home_missing AND NOT away_missing AS linked
FROM (
    SELECT league, season, "date" AS match_day, raw_home_team, raw_away_team, home_team, away_team,
        NOT EXISTS (
            FROM lineup_rows AS l
            WHERE l.league = m.league AND l.season = m.season AND l.match_day = m."date" AND canonical_team = home_team
        ) AS home_missing,
        NOT EXISTS (
            FROM lineup_rows AS l
            WHERE l.league = m.league AND l.season = m.season AND l.match_day = m."date" AND canonical_team = away_team
        ) AS away_missing
    FROM fetched_matches AS m
    WHERE NOT refetched
)
