-- uses: appearance_links
WITH listed AS (
    SELECT DISTINCT league, season, player_key
    FROM lineup_rows SEMI JOIN (SELECT * FROM match_links WHERE linked) USING (league, season, match_day)
),
played AS (SELECT DISTINCT league, season, player_key FROM appearance_links WHERE linked),
names AS (
    SELECT league, season, listed.player_key AS in_lineup, played.player_key AS in_feed
    FROM listed FULL JOIN played USING (league, season, player_key)
)
SELECT league, season, count(in_lineup) AS lineup_names, count(in_feed) AS feed_names,
    count(*) FILTER (WHERE in_lineup = in_feed) AS shared_names,
    lineup_names - shared_names AS lineup_only,
    coalesce(100 * shared_names / nullif(lineup_names, 0), 0) AS overlap_pct,
    overlap_pct < 50 AS warn,
    coalesce(list(in_lineup ORDER BY in_lineup) FILTER (WHERE in_lineup IS NOT NULL AND in_feed IS NULL), [])[:20]
        AS first_missing
FROM (SELECT DISTINCT league, season FROM match_links WHERE linked) LEFT JOIN names USING (league, season)
GROUP BY league, season
