-- uses: player_performance
SELECT season,
    row_number() OVER (
        PARTITION BY season ORDER BY total_xg DESC NULLS LAST, player_name NULLS LAST, team NULLS LAST, league
    ) AS place,
    player_name, team, league, total_xg, total_goals, xg_per_90, match_appearances,
    round_even(round(100 * total_goals / nullif(total_xg, 0), 7), 0) / 100 AS goals_xg_ratio
FROM player_performance
QUALIFY place <= 10
