-- uses: stage_matches
SELECT * EXCLUDE (league, season),
    CASE sign(goals_scored - goals_conceded) WHEN 1 THEN 'win' WHEN -1 THEN 'loss' ELSE 'draw' END AS match_result,
    (CASE sign(goals_scored - goals_conceded) WHEN 1 THEN 3 WHEN 0 THEN 1 ELSE 0 END)::BIGINT AS points,
    xg_for - xg_against AS xg_diff,
    goals_scored - goals_conceded AS score_diff,
    league, season
FROM (
    SELECT match_date, home_team AS team, away_team AS opponent, true AS is_home,
        home_score AS goals_scored, away_score AS goals_conceded, home_xg AS xg_for, away_xg AS xg_against,
        home_np_xg AS np_xg_for, away_np_xg AS np_xg_against, home_ppda AS ppda, away_ppda AS opponent_ppda,
        home_deep_completions AS deep_completions, away_deep_completions AS opponent_deep_completions, league, season
    FROM stage_matches
    UNION ALL
    SELECT match_date, away_team, home_team, false, away_score, home_score, away_xg, home_xg,
        away_np_xg, home_np_xg, away_ppda, home_ppda, away_deep_completions, home_deep_completions, league, season
    FROM stage_matches
)
