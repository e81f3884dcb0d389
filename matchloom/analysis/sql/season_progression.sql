-- uses: team_matches
WITH days AS (
    SELECT league, season, team, match_date, count(*) AS matches, sum(points) AS won, sum(score_diff) AS margin,
        sum(xg_for) AS xg, count(xg_for) AS xg_values, count(*) FILTER (WHERE score_diff < 0) AS losses
    FROM team_matches
    WHERE team IS NOT NULL AND match_date IS NOT NULL AND score_diff IS NOT NULL
    GROUP BY ALL
),
daily_tables AS (
    SELECT league, season, team, match_date,
        (sum(coalesce(won, 0)) OVER so_far)::BIGINT AS points,
        (sum(coalesce(margin, 0)) OVER so_far)::BIGINT AS goal_difference,
        sum(losses) OVER so_far AS all_losses
    FROM (SELECT DISTINCT league, season, team FROM days)
    JOIN (SELECT DISTINCT league, season, match_date FROM days) USING (league, season)
    LEFT JOIN days USING (league, season, team, match_date)
    WINDOW so_far AS (PARTITION BY league, season, team ORDER BY match_date)
),
placed AS (
    SELECT *, rank() OVER (PARTITION BY league, season, match_date ORDER BY points DESC, goal_difference DESC) AS place
    FROM daily_tables
)
SELECT league, season, team, match_date, (sum(matches) OVER so_far)::BIGINT AS matches_played, points, goal_difference,
    place AS table_position, (sum(won) OVER recent)::BIGINT AS form_points,
    sum(xg) OVER recent / sum(xg_values) OVER recent AS form_xg_for,
    count(*) FILTER (WHERE losses = 0) OVER (PARTITION BY league, season, team, all_losses ORDER BY match_date)
        AS unbeaten_run
FROM days JOIN placed USING (league, season, team, match_date)
WINDOW so_far AS (PARTITION BY league, season, team ORDER BY match_date),
    recent AS (PARTITION BY league, season, team ORDER BY match_date ROWS 4 PRECEDING)
