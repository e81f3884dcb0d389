-- uses: team_matches, appearance_rows
WITH players AS (
    SELECT league, season, left(game, 10) AS match_day, canonical_team AS team, count(*) AS appearances,
        sum(goals)::BIGINT AS player_goals, fsum(xg) FILTER (WHERE isfinite(xg)) AS player_xg,
        sum(own_goals)::BIGINT AS own_goals
    FROM appearance_rows WHERE game IS NOT NULL AND canonical_team IS NOT NULL GROUP BY 1, 2, 3, 4
),
teams AS (
    SELECT league, season, match_date::VARCHAR AS match_day, team, count(*) AS sides,
        sum(goals_scored)::BIGINT AS team_goals, fsum(xg_for) AS team_xg, any_value(opponent) AS opponent
    FROM team_matches SEMI JOIN appearance_rows USING (league, season)
    WHERE match_date IS NOT NULL AND team IS NOT NULL GROUP BY ALL
),
helped AS (
    SELECT t.*, CASE WHEN sides = 1 THEN coalesce(p.own_goals, 0) END AS own_goals_for
    FROM teams AS t LEFT JOIN players AS p
        ON p.league = t.league AND p.season = t.season AND p.match_day = t.match_day AND p.team = t.opponent
)
SELECT league, season, match_day, team, coalesce(t.sides, 0) AS sides, coalesce(p.appearances, 0) AS appearances,
    team_goals, player_goals, own_goals_for, team_xg, player_xg,
    CASE
        WHEN t.sides IS NULL THEN 'no_match'
        WHEN p.appearances IS NULL THEN 'no_players'
        WHEN t.sides > 1 THEN 'ambiguous'
        WHEN team_goals + player_goals + team_xg + player_xg IS NULL THEN 'incomplete'
        WHEN team_goals <> player_goals + own_goals_for THEN 'goals_differ'
        WHEN round(abs(team_xg - player_xg), 9) > 0.01 THEN 'xg_differs'
        ELSE 'ok'
    END AS status
FROM helped AS t FULL JOIN players AS p USING (league, season, match_day, team)
