-- uses: stage_matches, stage_player_stats, stage_lineups, duplicate_team_dates
SELECT model, check_name, failures, failures = 0 AS passed
FROM (
    SELECT 'stage_matches' AS model,
        count(*) FILTER (WHERE match_date IS NULL) AS not_null_match_date,
        count(*) FILTER (WHERE home_team IS NULL) AS not_null_home_team,
        count(*) FILTER (WHERE away_team IS NULL) AS not_null_away_team,
        count(*) FILTER (WHERE league IS NULL) AS not_null_league,
        count(*) FILTER (WHERE season IS NULL) AS not_null_season,
        count(*) FILTER (WHERE result IS NULL) AS not_null_result,
        count(*) FILTER (WHERE result NOT IN ('home_win', 'away_win', 'draw')) AS accepted_values_result,
        count(*) FILTER (WHERE home_xg < 0 OR away_xg < 0) AS no_negative_xg
    FROM stage_matches
    UNION ALL BY NAME
    SELECT 'stage_player_stats' AS model,
        count(*) FILTER (WHERE player_name IS NULL) AS not_null_player_name,
        count(*) FILTER (WHERE team IS NULL) AS not_null_team,
        count(*) FILTER (WHERE league IS NULL) AS not_null_league,
        count(*) FILTER (WHERE season IS NULL) AS not_null_season
    FROM stage_player_stats
    UNION ALL BY NAME
    SELECT 'stage_lineups' AS model,
        count(*) FILTER (WHERE player_name IS NULL) AS not_null_player_name,
        count(*) FILTER (WHERE team IS NULL) AS not_null_team,
        count(*) FILTER (WHERE league IS NULL) AS not_null_league,
        count(*) FILTER (WHERE season IS NULL) AS not_null_season,
        count(*) FILTER (WHERE is_home IS NULL) AS not_null_is_home
    FROM stage_lineups
    UNION ALL BY NAME
    SELECT 'team_matches' AS model, count(*) AS team_once_per_date FROM duplicate_team_dates
) UNPIVOT (failures FOR check_name IN (COLUMNS(* EXCLUDE (model))))
