-- uses: match_links
SELECT league, season, match_day, raw_home_team AS home_team, raw_away_team AS away_team,
    m.home_team AS home_canonical, m.away_team AS away_canonical, home_missing, away_missing,
    (
        SELECT count(DISTINCT canonical_team) FROM lineup_rows AS l
        WHERE l.league = m.league AND l.season = m.season AND l.match_day = m.match_day
    ) AS lineup_teams_that_day
FROM match_links AS m SEMI JOIN lineup_feed USING (league, season)
WHERE NOT linked
