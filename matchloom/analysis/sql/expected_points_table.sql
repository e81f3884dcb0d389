-- uses: team_matches
WITH sides AS (
    SELECT * FROM team_matches
    WHERE team IS NOT NULL AND score_diff IS NOT NULL AND xg_for >= 0 AND xg_for < 10 AND xg_against >= 0 AND xg_against < 10
),
goals AS (
    SELECT xg, n, exp(-xg) * pow(xg, n) / gamma(n + 1) AS chance
    FROM (SELECT xg_for AS xg FROM sides UNION SELECT xg_against FROM sides), range(60) AS counts(n)
),
chances AS (
    SELECT xg_for, xg_against,
        sum(own.chance * other.chance) FILTER (WHERE own.n > other.n) AS win,
        sum(own.chance * other.chance) FILTER (WHERE own.n = other.n) AS draw
    FROM (SELECT DISTINCT xg_for, xg_against FROM sides)
    JOIN goals AS own ON own.xg = xg_for JOIN goals AS other ON other.xg = xg_against
    GROUP BY ALL
)
SELECT team, league, season, count(*) AS matches, sum(sides.points)::BIGINT AS points,
    sum(win) AS expected_wins, sum(draw) AS expected_draws, sum(3 * win + draw) AS expected_points,
    sum(sides.points) / sum(3 * win + draw) AS points_ratio
FROM sides JOIN chances USING (xg_for, xg_against)
GROUP BY team, league, season
