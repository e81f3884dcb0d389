-- uses: team_matches
SELECT team, league, season,
    count(*) AS matches_played,
    round(avg(ppda)::DECIMAL(38, 10), 3)::DOUBLE AS avg_ppda,
    round(min(ppda)::DECIMAL(38, 10), 3)::DOUBLE AS best_ppda,
    round(max(ppda)::DECIMAL(38, 10), 3)::DOUBLE AS worst_ppda,
    round(stddev_samp(ppda)::DECIMAL(38, 10), 3)::DOUBLE AS ppda_consistency,
    round(avg(opponent_ppda)::DECIMAL(38, 10), 3)::DOUBLE AS avg_opponent_ppda,
    round(avg(deep_completions)::DECIMAL(38, 10), 1)::DOUBLE AS avg_deep_completions,
    sum(deep_completions)::DOUBLE AS total_deep_completions,
    round(avg(xg_for)::DECIMAL(38, 10), 3)::DOUBLE AS avg_xg_for,
    round(avg(np_xg_for)::DECIMAL(38, 10), 3)::DOUBLE AS avg_np_xg_for,
    count(*) FILTER (WHERE match_result = 'win') AS wins,
    round((wins / count(*))::DECIMAL(38, 10), 3)::DOUBLE AS win_rate
FROM team_matches
GROUP BY team, league, season
