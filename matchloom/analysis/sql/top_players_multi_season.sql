-- uses: player_performance
SELECT row_number() OVER (ORDER BY total_xg DESC NULLS LAST, player_name NULLS LAST, team NULLS LAST, league) AS place,
    *, round_even(round(100 * total_goals / nullif(total_xg, 0), 7), 0) / 100 AS goals_xg_ratio
FROM (
    SELECT player_name, team, league,
        sum(total_xg::DECIMAL(18, 3))::DOUBLE AS total_xg,
        sum(total_goals)::BIGINT AS total_goals,
        avg(xg_per_90) AS xg_per_90,
        sum(match_appearances)::BIGINT AS match_appearances
    FROM player_performance
    WHERE season IN ('2019', '2020', '2021', '2022', '2023')
    GROUP BY player_name, team, league
)
QUALIFY place <= 10
