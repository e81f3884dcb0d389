-- uses: league_standings, refreshed_sides
WITH upserted AS (
    SELECT team, league, season,
        count(*) AS matches_played,
        count(*) FILTER (WHERE scored > conceded) AS wins,
        count(*) FILTER (WHERE (scored <> conceded) IS NOT TRUE) AS draws,
        count(*) FILTER (WHERE scored < conceded) AS losses,
        3 * wins + count(*) FILTER (WHERE scored = conceded) AS points,
        sum(scored)::BIGINT AS goals_for,
        sum(conceded)::BIGINT AS goals_against,
        goals_for - goals_against AS goal_difference,
        round(sum(xg_for)::DECIMAL(38, 10), 2)::DOUBLE AS total_xg_for,
        round(sum(xg_against)::DECIMAL(38, 10), 2)::DOUBLE AS total_xg_against,
        round((sum(xg_for) - sum(xg_against))::DECIMAL(38, 10), 2)::DOUBLE AS total_xg_difference,
        round(avg(ppda)::DECIMAL(38, 10), 3)::DOUBLE AS avg_ppda,
        round(avg(deep)::DECIMAL(38, 10), 1)::DOUBLE AS avg_deep_completions,
        round((wins / count(*))::DECIMAL(38, 10), 3)::DOUBLE AS win_rate
    FROM refreshed_sides
    WHERE team IS NOT NULL AND season IN (SELECT season FROM match_refetch)
    GROUP BY team, league, season
)
SELECT *, true AS refreshed FROM upserted
UNION ALL
SELECT *, false FROM league_standings ANTI JOIN upserted USING (team, league, season) WHERE team IS NOT NULL
