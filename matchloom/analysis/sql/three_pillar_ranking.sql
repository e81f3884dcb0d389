-- uses: club_means
SELECT *, rank_xg + rank_xg_diff + rank_pressing AS combined_rank
FROM (
    SELECT team, league, round(xg_for, 2)::DOUBLE AS avg_xg_for, round(xg_gap, 2)::DOUBLE AS xg_diff,
        round(ppda, 2)::DOUBLE AS avg_ppda, avg_win_rate AS win_rate, avg_points,
        rank() OVER (ORDER BY xg_for DESC NULLS LAST) AS rank_xg,
        rank() OVER (ORDER BY xg_gap DESC NULLS LAST) AS rank_xg_diff,
        rank() OVER (ORDER BY ppda NULLS LAST) AS rank_pressing
    FROM club_means
)
ORDER BY combined_rank, team, league
LIMIT 5
