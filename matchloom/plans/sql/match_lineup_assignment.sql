-- Tries every assignment for each run of fixtures that lie close enough to want the same lineup.
-- uses: stage_matches, dated_lineup_rows
WITH RECURSIVE fixtures AS (
    SELECT DISTINCT league, season, match_date, home_team, away_team, list_sort([home_team, away_team]) AS teams
    FROM stage_matches SEMI JOIN lineup_feed USING (league, season)
    WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
),
sides AS (SELECT DISTINCT league, season, game, lineup_date, canonical_team AS team FROM dated_lineup_rows),
lineups AS (
    SELECT DISTINCT league, season, lineup_date, [one.team, other.team] AS teams
    FROM sides AS one JOIN sides AS other USING (league, season, game, lineup_date)
    WHERE one.team < other.team
),
queued AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY league, season, teams, match_date, home_team) AS place,
        coalesce(match_date - lag(match_date) OVER meetings > 2, true) AS opens_run
    FROM fixtures
    WINDOW meetings AS (PARTITION BY league, season, teams ORDER BY match_date, home_team)
),
choices AS MATERIALIZED (
    SELECT place, opens_run, lineup_date, (lineup_date = match_date)::INTEGER AS same_day
    FROM queued JOIN lineups USING (league, season, teams)
    WHERE abs(lineup_date - match_date) <= 1
    UNION ALL SELECT place, opens_run, NULL, 0 FROM queued
),
tried AS (
    SELECT place AS first_place, [lineup_date] AS chosen, same_day FROM choices WHERE opens_run
    UNION ALL
    SELECT first_place, chosen || [lineup_date], tried.same_day + choices.same_day
    FROM tried JOIN choices ON place = first_place + len(chosen)
    WHERE NOT opens_run AND list_contains(chosen, lineup_date) IS NOT TRUE
),
best AS (
    SELECT first_place, first(chosen ORDER BY len(chosen) DESC, list_count(chosen) DESC, same_day DESC, chosen) AS dates
    FROM tried
    GROUP BY first_place
)
SELECT league, season, match_date, home_team, away_team, dates[place - first_place + 1] AS lineup_date,
    (lineup_date - match_date)::INTEGER AS day_shift
FROM queued ASOF JOIN best ON place >= first_place
