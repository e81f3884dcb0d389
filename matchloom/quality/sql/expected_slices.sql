-- Every supported league with every kept season, and its rows in each feed.
SELECT league, season, load_order, showcase_team,
    (SELECT count(*) FROM match_feed AS f WHERE f.league = s.league AND f.season = s.season) AS match_rows,
    (SELECT count(*) FROM match_refetch AS f WHERE f.league = s.league AND f.season = s.season) AS refetch_rows,
    (SELECT count(*) FROM player_feed AS f WHERE f.league = s.league AND f.season = s.season) AS player_rows,
    (SELECT count(*) FROM lineup_feed AS f WHERE f.league = s.league AND f.season = s.season) AS lineup_rows
FROM (SELECT *, unnest(range(2014, 2025))::VARCHAR AS season FROM leagues) AS s
