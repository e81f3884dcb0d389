-- uses: team_matches
SELECT * FROM team_matches WHERE goals_scored > goals_conceded
