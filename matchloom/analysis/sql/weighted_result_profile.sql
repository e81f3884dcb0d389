-- uses: team_matches
SELECT match_result,
    count(*) AS total_matches,
    round(favg(xg_for)::DECIMAL(38, 10), 3)::DOUBLE AS xg_for,
    round(favg(xg_against)::DECIMAL(38, 10), 3)::DOUBLE AS xg_against,
    round(favg(xg_diff)::DECIMAL(38, 10), 3)::DOUBLE AS xg_diff,
    round(favg(np_xg_for)::DECIMAL(38, 10), 3)::DOUBLE AS np_xg_for,
    round(favg(ppda)::DECIMAL(38, 10), 3)::DOUBLE AS ppda,
    round(favg(opponent_ppda)::DECIMAL(38, 10), 3)::DOUBLE AS opp_ppda,
    round(favg(deep_completions)::DECIMAL(38, 10), 1)::DOUBLE AS deep_completions,
    round(favg(goals_scored)::DECIMAL(38, 10), 3)::DOUBLE AS goals_scored
FROM team_matches
GROUP BY match_result
