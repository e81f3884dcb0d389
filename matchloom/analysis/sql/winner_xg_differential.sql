-- uses: league_profiles
SELECT *, round((avg_xg_for - avg_xg_against)::DECIMAL(38, 10), 3)::DOUBLE AS xg_differential
FROM (
    SELECT league, season,
        round(avg_xg_for::DECIMAL(38, 10), 3)::DOUBLE AS avg_xg_for,
        round(avg_xg_against::DECIMAL(38, 10), 3)::DOUBLE AS avg_xg_against
    FROM league_profiles
    WHERE match_result = 'win'
)
