-- uses: team_matches
SELECT match_date, team, league, season, count(*) AS appearances FROM team_matches GROUP BY ALL HAVING count(*) > 1
