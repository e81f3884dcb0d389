-- uses: expected_slices, team_matches, stage_player_stats, stage_lineups
WITH requested AS (
    SELECT *, count(*) FILTER (WHERE match_rows = 0) OVER (ORDER BY season, load_order, league) AS gaps
    FROM expected_slices
    WHERE season <= '2023'
),
clubs AS (
    SELECT league, season, count(team) AS teams
    FROM (
        SELECT league, season, team FROM team_matches
        UNION SELECT league, season, team FROM stage_player_stats
        UNION SELECT league, season, team FROM stage_lineups
    )
    GROUP BY league, season
)
SELECT league, season,
    CASE WHEN gaps = 0 THEN 'loaded' WHEN gaps = 1 AND r.match_rows = 0 THEN 'failed' ELSE 'not_run' END AS status,
    if(gaps = 0, r.match_rows, 0) AS match_rows,
    if(gaps = 0, r.player_rows, 0) AS player_rows,
    if(gaps = 0, r.lineup_rows, 0) AS lineup_rows,
    if(gaps = 0, clubs.teams, 0) AS teams
FROM requested AS r LEFT JOIN clubs USING (league, season)
