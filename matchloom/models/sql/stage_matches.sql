-- uses: conform_matches
SELECT "date"::DATE AS match_date, home_team, away_team, league, season, home_score, away_score,
    home_xg, away_xg, home_np_xg, away_np_xg, home_ppda, away_ppda, home_deep_completions, away_deep_completions,
    CASE WHEN home_score > away_score THEN 'home_win' WHEN home_score < away_score THEN 'away_win' ELSE 'draw' END
        AS result,
    home_xg - away_xg AS xg_diff,
    home_score - away_score AS score_diff
FROM conform_matches
