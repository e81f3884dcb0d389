-- uses: league_standings
WITH means AS (
    SELECT team, league, season,
        round(avg(xg_for)::DECIMAL(38, 10), 3)::DOUBLE AS avg_xg_for,
        round(avg(xg_against)::DECIMAL(38, 10), 3)::DOUBLE AS avg_xg_against
    FROM team_matches
    GROUP BY team, league, season
),
scored AS (
    SELECT s.*, avg_xg_for, avg_xg_against,
        CASE WHEN count(DISTINCT avg_xg_for) OVER slice > 1
            THEN (avg_xg_for - avg(avg_xg_for) OVER slice) / stddev_samp(avg_xg_for) OVER slice END AS xg_z,
        CASE WHEN count(DISTINCT avg_ppda) OVER slice > 1
            THEN (avg(avg_ppda) OVER slice - avg_ppda) / stddev_samp(avg_ppda) OVER slice END AS pressing_z,
        CASE WHEN count(DISTINCT avg_deep_completions) OVER slice > 1
            THEN (avg_deep_completions - avg(avg_deep_completions) OVER slice)
                / stddev_samp(avg_deep_completions) OVER slice END AS deep_z
    FROM league_standings AS s
    JOIN means AS m ON s.team IS NOT DISTINCT FROM m.team AND s.league = m.league AND s.season = m.season
    WINDOW slice AS (PARTITION BY s.league, s.season)
)
SELECT team, league, season, matches_played, wins, draws, losses, points, goals_for, goals_against, goal_difference,
    total_xg_for, total_xg_against, avg_xg_for, avg_xg_against, avg_ppda, avg_deep_completions, win_rate,
    round(xg_z::DECIMAL(38, 10), 2)::DOUBLE AS xg_for_z,
    round(pressing_z::DECIMAL(38, 10), 2)::DOUBLE AS ppda_z,
    round(deep_z::DECIMAL(38, 10), 2)::DOUBLE AS deep_completions_z
FROM scored
