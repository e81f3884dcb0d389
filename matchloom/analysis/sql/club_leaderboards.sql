-- uses: club_means
SELECT board,
    row_number() OVER (
        PARTITION BY board ORDER BY if(board IN ('defence', 'pressing'), score, -score) NULLS LAST, team, league
    ) AS place,
    team, league, score::DOUBLE AS score, avg_win_rate, avg_points
FROM (
    SELECT *,
        unnest(['attack', 'defence', 'pressing', 'xg_difference', 'finishing']) AS board,
        unnest([round(xg_for, 2)::DOUBLE, round(xg_against, 2), round(ppda, 2), round(xg_gap, 2), round(finishing, 3)])
            AS score
    FROM club_means
)
QUALIFY place <= 5
