-- uses: flagged_events, team_names
WITH timed AS (
    SELECT event_id, match_id, match_period, canonical_name AS team, event_type, is_progressive_carry,
        match_minute::BIGINT * 60 + match_second AS clock,
        CASE WHEN isfinite(start_location[1]) THEN start_location[1] END AS x,
        row_number() OVER (PARTITION BY match_id, match_period ORDER BY match_minute, match_second, event_id) AS step
    FROM (SELECT DISTINCT ON (event_id) * FROM flagged_events) AS e JOIN team_names ON e.team = raw_name
    WHERE match_period IS NOT NULL AND match_minute IS NOT NULL AND match_second IS NOT NULL
),
opened AS (
    SELECT *, coalesce(lag(team) OVER play <> team OR lag(event_type) OVER play = 'Shot', true) AS opens
    FROM timed WHERE event_type IN ('Pass', 'Carry', 'Reception', 'Recovery', 'Shot')
    WINDOW play AS (PARTITION BY match_id, match_period ORDER BY step)
),
spells AS (
    SELECT first(event_id ORDER BY step) AS first_event_id, match_id, match_period, team, count(*) AS touches,
        count(*) FILTER (WHERE event_type = 'Pass') AS passes,
        count(*) FILTER (WHERE is_progressive_carry) AS progressive_carries,
        last(clock ORDER BY step) - first(clock ORDER BY step) AS duration_seconds,
        first(x ORDER BY step) AS start_x, max(x) AS max_x, bool_or(event_type = 'Shot') AS has_shot, opening,
        lead(opening) OVER (PARTITION BY match_id, match_period ORDER BY opening) AS next_opening
    FROM (
        SELECT *, max(CASE WHEN opens THEN step END) OVER (PARTITION BY match_id, match_period ORDER BY step) AS opening
        FROM opened
    )
    GROUP BY match_id, match_period, team, opening
)
SELECT * EXCLUDE (has_shot, opening, next_opening),
    (
        SELECT count(*) FROM timed AS t
        WHERE t.match_id = s.match_id AND t.match_period = s.match_period AND t.event_type = 'Pressure'
            AND t.team <> s.team AND t.step > opening AND t.step < coalesce(next_opening, t.step + 1)
    ) AS pressures_faced,
    CASE WHEN has_shot THEN 'shot' WHEN next_opening IS NULL THEN 'period_end' ELSE 'turnover' END AS ended_by
FROM spells AS s
