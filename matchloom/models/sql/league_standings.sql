-- uses: team_matches
SELECT team, league, season,
    count(*) AS matches_played,
    count(*) FILTER (WHERE match_result = 'win') AS wins,
    count(*) FILTER (WHERE match_result = 'draw') AS draws,
    count(*) FILTER (WHERE match_result = 'loss') AS losses,
    sum(points)::BIGINT AS points,
    sum(goals_scored)::BIGINT AS goals_for,
    sum(goals_conceded)::BIGINT AS goals_against,
    (sum(goals_scored) - sum(goals_conceded))::BIGINT AS goal_difference,
    round(sum(xg_for)::DECIMAL(38, 10), 2)::DOUBLE AS total_xg_for,
    round(sum(xg_against)::DECIMAL(38, 10), 2)::DOUBLE AS total_xg_against,
    round((sum(xg_for) - sum(xg_against))::DECIMAL(38, 10), 2)::DOUBLE AS total_xg_difference,
    round(avg(ppda)::DECIMAL(38, 10), 3)::DOUBLE AS avg_ppda,
    round(avg(deep_completions)::DECIMAL(38, 10), 1)::DOUBLE AS avg_deep_completions,
    round((wins / count(*))::DECIMAL(38, 10), 3)::DOUBLE AS win_rate
FROM team_matches
GROUP BY team, league, season
