-- Both sides of every match once the refetched slices have replaced their first fetch.
-- uses: replace_slices
SELECT league, season, unnest([true, false]) AS is_home,
    unnest([home_team, away_team]) AS team, unnest([away_team, home_team]) AS opponent,
    unnest([home_score, away_score]) AS scored, unnest([away_score, home_score]) AS conceded,
    unnest([home_xg, away_xg]) AS xg_for, unnest([away_xg, home_xg]) AS xg_against,
    unnest([home_ppda, away_ppda]) AS ppda, unnest([home_deep_completions, away_deep_completions]) AS deep
FROM replace_slices
