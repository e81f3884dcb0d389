-- uses: lineup_rows
SELECT player AS player_name, canonical_team AS team, is_home, player_position AS "position",
    formation_place, sub_in, sub_out, shots_on_target, fouls_committed, fouls_suffered,
    offsides, saves, goals_conceded, shots_faced, goal_assists, league, season
FROM lineup_rows
