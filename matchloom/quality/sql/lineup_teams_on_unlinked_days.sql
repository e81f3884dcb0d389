-- uses: match_links
SELECT DISTINCT league, season, match_day, canonical_team AS team
FROM lineup_rows SEMI JOIN (SELECT * FROM match_links WHERE NOT linked) USING (league, season, match_day)
WHERE canonical_team IS NOT NULL
