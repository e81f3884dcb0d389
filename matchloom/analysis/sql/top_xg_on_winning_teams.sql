-- uses: player_performance, league_standings
WITH regulars AS (
    SELECT p.*, win_rate, count(*) FILTER (WHERE win_rate >= 0.55::DOUBLE) OVER () AS strict_candidates
    FROM player_performance AS p JOIN league_standings USING (team, league, season)
    WHERE season = (SELECT max(season) FROM player_performance)
        AND league IN (SELECT league FROM leagues WHERE featured)
        AND match_appearances >= 5 AND total_xg > 0
)
SELECT row_number() OVER (ORDER BY total_xg DESC, player_name NULLS LAST, team, league) AS place,
    player_name, team, league, season, total_xg, total_goals,
    round((total_goals / total_xg)::DECIMAL(38, 10), 2)::DOUBLE AS conversion_rate,
    match_appearances, if(strict_candidates BETWEEN 1 AND 4, 0.5, 0.55)::DOUBLE AS min_win_rate
FROM regulars
WHERE win_rate >= min_win_rate
QUALIFY place <= 10
