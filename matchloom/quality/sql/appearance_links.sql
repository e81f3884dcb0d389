-- Every appearance with whether any of its matches is linked; null if it has none.
-- uses: match_links, appearance_rows
SELECT * FROM appearance_rows
LEFT JOIN (
    SELECT league, season, match_day, canonical_team, bool_or(linked) AS linked
    FROM (SELECT *, unnest([home_team, away_team]) AS canonical_team FROM match_links)
    GROUP BY ALL
) USING (league, season, match_day, canonical_team)
