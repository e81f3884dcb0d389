-- uses: team_matches
SELECT league, season, match_result, is_home,
    count(*) AS matches,
    round(avg(goals_scored)::DECIMAL(38, 10), 2)::DOUBLE AS avg_goals_scored,
    round(avg(goals_conceded)::DECIMAL(38, 10), 2)::DOUBLE AS avg_goals_conceded,
    round(avg(xg_for)::DECIMAL(38, 10), 3)::DOUBLE AS avg_xg_for,
    round(avg(xg_against)::DECIMAL(38, 10), 3)::DOUBLE AS avg_xg_against,
    round(avg(xg_diff)::DECIMAL(38, 10), 3)::DOUBLE AS avg_xg_diff,
    round(avg(np_xg_for)::DECIMAL(38, 10), 3)::DOUBLE AS avg_np_xg_for,
    round(avg(np_xg_against)::DECIMAL(38, 10), 3)::DOUBLE AS avg_np_xg_against,
    round(avg(ppda)::DECIMAL(38, 10), 3)::DOUBLE AS avg_ppda,
    round(avg(opponent_ppda)::DECIMAL(38, 10), 3)::DOUBLE AS avg_opponent_ppda,
    round((avg(ppda) - avg(opponent_ppda))::DECIMAL(38, 10), 3)::DOUBLE AS avg_ppda_diff,
    round(avg(deep_completions)::DECIMAL(38, 10), 1)::DOUBLE AS avg_deep_completions,
    round(avg(opponent_deep_completions)::DECIMAL(38, 10), 1)::DOUBLE AS avg_opponent_deep_completions,
    round(stddev_samp(xg_for)::DECIMAL(38, 10), 3)::DOUBLE AS stddev_xg_for,
    round(stddev_samp(ppda)::DECIMAL(38, 10), 3)::DOUBLE AS stddev_ppda
FROM team_matches
GROUP BY league, season, match_result, is_home
