SELECT league, season, competition_id, season_id,
    count(event_id) AS event_rows,
    count(DISTINCT event_id) AS distinct_events,
    count(DISTINCT match_id) AS matches,
    count(*) FILTER (WHERE len(start_location) >= 2) AS located_rows,
    coalesce(sum(length(tactics)), 0)::BIGINT AS tactics_chars
FROM event_coverage LEFT JOIN event_feed USING (league, season)
GROUP BY league, season, competition_id, season_id
