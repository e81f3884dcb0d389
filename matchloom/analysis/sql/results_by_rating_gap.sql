-- uses: stage_matches, rating_history
WITH daily AS (
    SELECT team, valid_from, max(elo) AS elo
    FROM rating_history
    WHERE elo IS NOT NULL AND valid_from IS NOT NULL
    GROUP BY team, valid_from
)
SELECT league, (floor((home.elo - away.elo) / 50) * 50)::BIGINT AS gap_from,
    count(*) AS matches,
    count(*) FILTER (WHERE result = 'home_win') AS home_wins,
    count(*) FILTER (WHERE result = 'draw') AS draws,
    count(*) FILTER (WHERE result = 'away_win') AS away_wins,
    avg(xg_diff) AS avg_xg_diff
FROM (SELECT * FROM stage_matches WHERE match_date IS NOT NULL)
ASOF JOIN daily AS home ON home_team = home.team AND match_date > home.valid_from
ASOF JOIN daily AS away ON away_team = away.team AND match_date > away.valid_from
GROUP BY ALL
