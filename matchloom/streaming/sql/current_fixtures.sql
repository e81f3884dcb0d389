-- uses: fetched_matches
SELECT league, season, "date"::DATE AS match_date, home_team, away_team,
    home_score, away_score, home_xg, away_xg, fetched_at
FROM fetched_matches
WHERE "date" IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY league, season, "date", home_team, away_team
    ORDER BY fetched_at DESC, home_score DESC NULLS LAST, away_score DESC NULLS LAST,
        home_xg DESC NULLS LAST, away_xg DESC NULLS LAST
)
