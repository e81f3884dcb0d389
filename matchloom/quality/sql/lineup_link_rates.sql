-- uses: match_lineup_assignment
SELECT league, season, count(*) AS fixtures, count(lineup_date) AS linked,
    count(*) FILTER (day_shift <> 0) AS shifted, 100 * linked / fixtures AS link_rate, link_rate >= 95 AS passed
FROM match_lineup_assignment
GROUP BY league, season
