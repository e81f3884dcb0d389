-- uses: team_matches, player_performance, refreshed_sides
WITH sides AS (
    SELECT false AS synced, league, season, team, opponent, match_result, is_home FROM team_matches
    UNION ALL
    SELECT true, league, season, team, opponent,
        CASE WHEN scored > conceded THEN 'win' WHEN scored < conceded THEN 'loss' ELSE 'draw' END, is_home
    FROM refreshed_sides
),
mart_keys AS (
    SELECT unnest(['league_standings', 'tactical_analysis', 'team_comparison']) AS mart, synced, season,
        [league, team] AS parts
    FROM sides
    UNION SELECT 'winning_profiles', synced, season, [league, match_result, is_home::VARCHAR] FROM sides
    UNION SELECT 'head_to_head', synced, season, [league, team, opponent] FROM sides WHERE team < opponent
    UNION SELECT 'player_performance', unnest([false, true]), season, [league, team, player_name]
    FROM player_performance
),
fates AS (
    SELECT mart, season, list_count(parts) = len(parts) AS complete,
        bool_or(NOT synced) AS was_served, bool_or(synced AND season = '2024') AS is_synced
    FROM mart_keys
    GROUP BY mart, season, parts
)
SELECT mart, season,
    count(*) FILTER (WHERE complete AND is_synced AND NOT was_served) AS inserted,
    count(*) FILTER (WHERE complete AND is_synced AND was_served) AS updated,
    count(*) FILTER (WHERE NOT complete AND is_synced) AS rejected,
    count(*) FILTER (WHERE complete AND was_served AND NOT is_synced) AS untouched,
    inserted + updated + untouched AS served_rows
FROM fates
GROUP BY mart, season
HAVING served_rows + rejected > 0
