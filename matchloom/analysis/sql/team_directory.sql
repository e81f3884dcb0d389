-- uses: league_standings
SELECT team, league, count(*) AS seasons, min(season) AS first_season, max(season) AS last_season,
    max(latest) AS league_latest_season
FROM (SELECT *, max(season) OVER (PARTITION BY league) AS latest FROM league_standings)
WHERE team IS NOT NULL
GROUP BY team, league
