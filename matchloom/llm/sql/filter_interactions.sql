WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
verdicts AS (
    SELECT doc_id, part, list_filter([
        CASE WHEN len(words) < 200 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body) THEN 'C' END,
        CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
        CASE WHEN rank() OVER (PARTITION BY body ORDER BY doc_id NULLS LAST) > 1 THEN 'E' END
    ], lambda letter: letter IS NOT NULL) AS failed
    FROM texts
),
alike AS (
    SELECT part, failed, count(*) AS n,
        count_if(coalesce(doc_id IN (SELECT doc_id FROM labels WHERE quality = 1), false)) AS good,
        count_if(coalesce(doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1), false)) AS toxic
    FROM verdicts
    GROUP BY part, failed
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
steps AS (
    SELECT [a.letter, b.letter, c.letter, d.letter, e.letter] AS chain, step::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct(chain)) = 5
),
judged AS (
    SELECT *, list_contains(failed, chain[step]) AS fails, list_has_any(failed, chain[1:step - 1]) AS is_gone
    FROM alike, steps
),
counted AS (
    SELECT part, array_to_string(chain, '') AS filter_order, step, chain[step] AS letter,
        sum(if(NOT fails AND NOT is_gone, n, 0))::BIGINT AS kept,
        sum(if(fails AND NOT is_gone, n, 0))::BIGINT AS removed,
        sum(if(fails AND is_gone, n, 0))::BIGINT AS redundant,
        sum(if(fails AND len(failed) = 1, n, 0))::BIGINT AS unique_fails,
        sum(if(fails AND NOT is_gone, good, 0))::BIGINT AS good_lost,
        sum(if(fails AND NOT is_gone, toxic, 0))::BIGINT AS toxic_lost
    FROM judged
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
