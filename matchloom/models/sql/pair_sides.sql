-- Both sides of every match between two different teams, with the measures of the lower name as a's.
-- uses: team_matches
SELECT least(team, opponent) AS team_a, greatest(team, opponent) AS team_b, league, season, match_date, is_home,
    if(team < opponent, goals_scored, goals_conceded) AS a_goals,
    if(team < opponent, goals_conceded, goals_scored) AS b_goals,
    if(team < opponent, xg_for, xg_against) AS a_xg,
    if(team < opponent, xg_against, xg_for) AS b_xg,
    match_result = 'draw' AS drawn
FROM team_matches
WHERE team <> opponent
