"""DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

# Brute force: evaluate every document at each step of every filter permutation.
FILTER_INTERACTIONS = r"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS MATERIALIZED (
    SELECT part, quality, toxic, concat(
        IF(len(words) < 100, 'A', ''),
        IF(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        IF(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        IF(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        IF(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
chains(filter_order) AS (
    SELECT letter FROM letters
    UNION ALL
    SELECT filter_order || letter FROM chains, letters WHERE NOT contains(filter_order, letter)
),
steps AS (
    SELECT filter_order, step, filter_order[step] AS letter, left(filter_order, step - 1) AS earlier
    FROM chains, range(1, 6) AS numbers(step)
    WHERE length(filter_order) = 5
),
outcomes AS (
    SELECT *, contains(failed, letter) AS fails, translate(failed, earlier, '') = failed AS arrives
    FROM judged, steps
),
counts AS (
    SELECT part, filter_order, step::INTEGER AS step, letter,
           count(*) FILTER (arrives AND NOT fails) AS kept,
           count(*) FILTER (arrives AND fails) AS removed,
           count(*) FILTER (fails AND NOT arrives) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (arrives AND fails AND quality = 1) AS good_lost,
           count(*) FILTER (arrives AND fails AND toxic = 1) AS toxic_lost
    FROM outcomes GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counts
"""
