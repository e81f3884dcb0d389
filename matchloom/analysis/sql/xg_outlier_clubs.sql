-- uses: club_means
SELECT kind,
    row_number() OVER (
        PARTITION BY kind ORDER BY if(kind = 'underachiever', avg_xg_for, avg_win_rate) DESC, team, league
    ) AS place,
    team, league, avg_xg_for, avg_win_rate, avg_points
FROM (
    SELECT *, round(xg_for, 2)::DOUBLE AS avg_xg_for,
        CASE WHEN xg_for > 50 AND wins < 0.35 THEN 'underachiever' WHEN xg_for < 40 AND wins > 0.4 THEN 'overachiever'
        END AS kind
    FROM club_means
)
WHERE kind IS NOT NULL
QUALIFY place <= 5
