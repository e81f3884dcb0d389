-- uses: appearance_rows
SELECT player AS player_name, canonical_team AS team, minutes_played AS "minutes", goals, assists, shots,
    CASE WHEN isfinite(xg) THEN xg END AS xg,
    CASE WHEN isfinite(xa) THEN xa END AS xa,
    CASE WHEN isfinite(xg_chain) THEN xg_chain END AS xg_chain,
    CASE WHEN isfinite(xg_buildup) THEN xg_buildup END AS xg_buildup,
    key_passes, yellow_cards AS yellow_card, red_cards AS red_card, own_goals,
    player_position AS "position", position_id, league, season
FROM appearance_rows
