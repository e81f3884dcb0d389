-- uses: league_standings
SELECT season,
    row_number() OVER (PARTITION BY season ORDER BY points DESC, goals_for DESC NULLS LAST, team, league) AS place,
    team, league, wins, draws, losses, goals_for, goals_against, total_xg_for, avg_ppda, points
FROM league_standings
WHERE team IS NOT NULL
QUALIFY place <= 40
