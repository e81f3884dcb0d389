-- uses: team_names
SELECT source, raw_name, canonical_name, aliased, count(*) AS occurrences
FROM (
    SELECT 'match_feed' AS source, unnest([home_team, away_team]) AS raw_name FROM match_feed
    UNION ALL SELECT 'match_list', unnest([home_team, away_team]) FROM match_list
    UNION ALL SELECT 'player_feed', team FROM player_feed
    UNION ALL SELECT 'lineup_feed', team FROM lineup_feed
    UNION ALL SELECT 'event_feed', team FROM event_feed
    UNION ALL SELECT 'club_ratings', team FROM club_ratings
) JOIN team_names USING (raw_name)
GROUP BY ALL
