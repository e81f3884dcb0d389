-- uses: rating_history
SELECT team, valid_from, elo
FROM rating_history
WHERE valid_from BETWEEN DATE '2022-08-01' AND DATE '2023-06-30'
QUALIFY row_number() OVER (PARTITION BY team ORDER BY valid_from DESC, elo DESC NULLS LAST) = 1
