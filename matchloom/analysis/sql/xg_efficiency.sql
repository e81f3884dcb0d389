-- uses: winning_profiles
SELECT match_result,
    sum(matches)::BIGINT AS total_matches,
    round(avg(p.avg_xg_for)::DECIMAL(38, 10), 3)::DOUBLE AS avg_xg_created,
    round(avg(p.avg_goals_scored)::DECIMAL(38, 10), 3)::DOUBLE AS avg_goals,
    round((avg(p.avg_goals_scored) / nullif(avg(p.avg_xg_for), 0))::DECIMAL(38, 10), 3)::DOUBLE AS goals_per_xg,
    round(avg(p.avg_xg_against)::DECIMAL(38, 10), 3)::DOUBLE AS avg_xg_allowed,
    round(avg(p.avg_goals_conceded)::DECIMAL(38, 10), 3)::DOUBLE AS avg_goals_conceded,
    round((avg(p.avg_goals_conceded) / nullif(avg(p.avg_xg_against), 0))::DECIMAL(38, 10), 3)::DOUBLE
        AS conceded_per_xg_allowed
FROM winning_profiles AS p
GROUP BY match_result
