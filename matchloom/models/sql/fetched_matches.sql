-- The conformed rows of the first fetch and of the refetch.
-- uses: team_names
SELECT refetched, fetched_at, home_team AS raw_home_team, away_team AS raw_away_team,
    strftime(kickoff, '%Y-%m-%d') AS "date",
    home.canonical_name AS home_team,
    away.canonical_name AS away_team,
    home_goals AS home_score,
    away_goals AS away_score,
    CASE WHEN isfinite(home_xg) THEN home_xg END AS home_xg,
    CASE WHEN isfinite(away_xg) THEN away_xg END AS away_xg,
    CASE WHEN isfinite(home_ppda) THEN home_ppda END AS home_ppda,
    CASE WHEN isfinite(away_ppda) THEN away_ppda END AS away_ppda,
    CASE WHEN isfinite(home_np_xg) THEN home_np_xg END AS home_np_xg,
    CASE WHEN isfinite(away_np_xg) THEN away_np_xg END AS away_np_xg,
    home_deep AS home_deep_completions,
    away_deep AS away_deep_completions,
    league, season
FROM (SELECT false AS refetched, * FROM match_feed UNION ALL SELECT true, * FROM match_refetch) AS feed
LEFT JOIN team_names AS home ON feed.home_team = home.raw_name
LEFT JOIN team_names AS away ON feed.away_team = away.raw_name
