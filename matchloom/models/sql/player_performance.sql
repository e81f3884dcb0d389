-- uses: stage_player_stats
SELECT player_name, team, league, season,
    count(*) AS match_appearances,
    sum("minutes")::BIGINT AS total_minutes,
    sum(goals)::BIGINT AS total_goals,
    sum(assists)::BIGINT AS total_assists,
    sum(own_goals)::BIGINT AS total_own_goals,
    sum(shots)::BIGINT AS total_shots,
    round(sum(xg)::DECIMAL(38, 10), 3)::DOUBLE AS total_xg,
    round(sum(xa)::DECIMAL(38, 10), 3)::DOUBLE AS total_xa,
    round(sum(xg_chain)::DECIMAL(38, 10), 3)::DOUBLE AS total_xg_chain,
    round(sum(xg_buildup)::DECIMAL(38, 10), 3)::DOUBLE AS total_xg_buildup,
    round((90 * sum(xg) / nullif(total_minutes, 0))::DECIMAL(38, 10), 3)::DOUBLE AS xg_per_90,
    round((90 * sum(goals) / nullif(total_minutes, 0))::DECIMAL(38, 10), 3)::DOUBLE AS goals_per_90,
    sum(key_passes)::BIGINT AS total_key_passes,
    sum(yellow_card)::BIGINT AS total_yellow_cards,
    sum(red_card)::BIGINT AS total_red_cards,
    first("position" ORDER BY times_played DESC, "position") AS primary_position
FROM (
    SELECT *, count("position") OVER (PARTITION BY player_name, team, league, season, "position") AS times_played
    FROM stage_player_stats
)
GROUP BY player_name, team, league, season
