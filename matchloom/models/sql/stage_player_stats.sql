-- uses: conform_player_stats
SELECT player_name, team, league, season, "minutes", goals, assists, shots, xg, xa, xg_chain, xg_buildup,
    key_passes, yellow_card, red_card, coalesce(own_goals, 0) AS own_goals, "position", position_id
FROM conform_player_stats
