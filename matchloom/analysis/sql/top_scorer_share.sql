-- uses: player_performance, league_standings
SELECT team, league, season, top_scorer, top_scorer_goals, team_total_goals,
    top_scorer_goals / team_total_goals AS goal_share,
    (100 * round(goal_share::DECIMAL(28, 10), 3))::DOUBLE AS top_scorer_pct,
    win_rate, (100 * win_rate::DECIMAL(9, 3))::DOUBLE AS win_rate_pct
FROM (
    SELECT team, league, season,
        first(player_name ORDER BY total_goals DESC NULLS LAST, player_name NULLS LAST) AS top_scorer,
        max(total_goals) AS top_scorer_goals,
        sum(total_goals)::BIGINT AS team_total_goals
    FROM player_performance
    GROUP BY team, league, season
    HAVING team_total_goals > 0
) JOIN league_standings USING (team, league, season)
