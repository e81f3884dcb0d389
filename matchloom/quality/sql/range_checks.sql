SELECT rule, league, season, count(value) AS checked, count(*) FILTER (WHERE violates) AS violations,
    arg_max(value, abs(value)) FILTER (WHERE violates) AS worst, violations = 0 AS passed
FROM (
    SELECT rule, league, season, CASE WHEN isfinite(cell) THEN cell END AS value,
        if(rule = 'home_xg_too_high', value >= 10, value < 0) AS violates
    FROM (
        SELECT league, season, unnest(['home_xg_negative', 'away_xg_negative', 'home_xg_too_high']) AS rule,
            unnest([home_xg, away_xg, home_xg]) AS cell
        FROM match_feed
        UNION ALL
        SELECT league, season, unnest(['xg_negative', 'minutes_negative']), unnest([xg, minutes_played])
        FROM player_feed
    )
)
GROUP BY rule, league, season
