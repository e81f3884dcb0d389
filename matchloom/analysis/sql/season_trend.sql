-- uses: league_standings
SELECT *, round_even(round(1000 * 10 / nullif(avg_ppda, 0), 7), 0) / 1000 AS pressing_intensity
FROM (
    SELECT season,
        round(avg(total_xg_for)::DECIMAL(38, 10), 2)::DOUBLE AS avg_xg_for,
        round(avg(total_xg_against)::DECIMAL(38, 10), 2)::DOUBLE AS avg_xg_against,
        round(avg(avg_ppda)::DECIMAL(38, 10), 2)::DOUBLE AS avg_ppda,
        round(avg(avg_deep_completions)::DECIMAL(38, 10), 1)::DOUBLE AS avg_deep,
        round(avg(win_rate)::DECIMAL(38, 10), 3)::DOUBLE AS avg_win_rate
    FROM league_standings
    WHERE team IS NOT NULL
    GROUP BY season
)
