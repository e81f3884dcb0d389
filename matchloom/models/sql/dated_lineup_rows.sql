-- The lineup rows whose game starts with a real day.
-- uses: lineup_rows
SELECT *, try_cast(match_day AS DATE) AS lineup_date
FROM lineup_rows
WHERE regexp_full_match(match_day, '\d{4}-\d\d-\d\d') AND year(lineup_date) > 0
