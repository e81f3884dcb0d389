-- uses: expected_slices, fetched_matches
WITH requested AS (
    SELECT *,
        count(*) FILTER (WHERE match_rows = 0) OVER in_order AS first_gaps,
        count(*) FILTER (WHERE match_rows + refetch_rows = 0) OVER in_order AS gaps
    FROM expected_slices
    WINDOW in_order AS (ORDER BY season, load_order, league)
),
fetches AS (
    SELECT league, season, refetched, count(*) AS matches,
        sum(coalesce(home_score, 0) + coalesce(away_score, 0))::BIGINT AS goals
    FROM fetched_matches
    GROUP BY ALL
)
SELECT r.league, r.season,
    CASE
        WHEN first_gaps = 0 THEN 'skipped'
        WHEN gaps = 0 THEN 'loaded'
        WHEN gaps = 1 AND r.match_rows + refetch_rows = 0 THEN 'failed'
        ELSE 'not_run'
    END AS status,
    if(gaps = 0, f.matches, 0) AS match_rows,
    if(gaps = 0, r.player_rows, 0) AS player_rows,
    if(gaps = 0, r.lineup_rows, 0) AS lineup_rows,
    if(gaps = 0, f.goals, 0) AS goals
FROM requested AS r
LEFT JOIN fetches AS f
    ON f.league = r.league AND f.season = r.season AND f.refetched = (first_gaps > 0 AND refetch_rows > 0)
