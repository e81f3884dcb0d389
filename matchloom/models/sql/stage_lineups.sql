-- uses: conform_lineups
SELECT player_name, team, league, season, is_home, "position",
    coalesce(formation_place, 0) AS formation_place,
    coalesce(sub_in, 0) AS sub_in,
    coalesce(sub_out, 0) AS sub_out,
    coalesce(shots_on_target, 0) AS shots_on_target,
    coalesce(shots_faced, 0) AS shots_faced,
    coalesce(fouls_committed, 0) AS fouls_committed,
    coalesce(fouls_suffered, 0) AS fouls_suffered,
    coalesce(offsides, 0) AS offsides,
    coalesce(saves, 0) AS saves,
    coalesce(goals_conceded, 0) AS goals_conceded,
    coalesce(goal_assists, 0) AS goal_assists
FROM conform_lineups
