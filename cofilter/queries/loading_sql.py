"""DuckDB reference SQL for the data loading queries."""

from cofilter.queries.common_sql import CATALOG_CTES, EXPORT_LINES_CTES, MATRIX_CTES

RATINGS_CSV_LOAD = f"""
WITH {EXPORT_LINES_CTES}
SELECT seq, file_name, user_id, business_id, stars FROM export_lines WHERE status = 'accepted'
"""

RATINGS_CSV_AUDIT = f"""
WITH {EXPORT_LINES_CTES}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'header') AS n_header,
       count(*) FILTER (status = 'blank') AS n_blank,
       count(*) FILTER (status = 'short') AS n_short,
       count(*) FILTER (status = 'missing_id') AS n_missing_id,
       count(*) FILTER (status = 'bad_stars') AS n_bad_stars,
       count(*) FILTER (status = 'accepted') AS n_accepted
FROM export_lines GROUP BY ALL
"""

CATALOG_LOAD = f"WITH {CATALOG_CTES} SELECT * FROM catalog"

CATALOG_COVERAGE = f"""
WITH {MATRIX_CTES}, {CATALOG_CTES},
requested AS (SELECT business_id, count(*) AS n FROM test_ratings GROUP BY ALL)
SELECT business_id, coalesce(b.n, 0) AS n_train, coalesce(r.n, 0) AS n_test,
       mean AS mean_stars, stars AS catalog_stars,
       CASE WHEN n_train > 3 THEN 'model' WHEN stars IS NOT NULL THEN 'catalog'
            ELSE 'uncovered' END AS status
FROM businesses b FULL JOIN requested r USING (business_id) FULL JOIN catalog USING (business_id)
WHERE business_id IS NOT NULL
"""

RATINGS_QUALITY_REPORT = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS n_rows,
       count(*) FILTER (NOT complete) AS n_null_id,
       count(*) FILTER (NOT regexp_full_match(user_id, '[A-Za-z0-9_-]{{22}}')
                     OR NOT regexp_full_match(business_id, '[A-Za-z0-9_-]{{22}}'))
           AS n_malformed_id,
       count(*) FILTER (stars IS NULL) AS n_null_stars,
       count(*) FILTER (isnan(stars) OR stars < 1 OR stars > 5) AS n_bad_stars,
       count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses,
       count(DISTINCT (user_id, business_id)) FILTER (complete) AS n_pairs,
       count(*) FILTER (complete) - n_pairs AS n_repeats,
       count(in_other) AS n_in_other
FROM (SELECT *, user_id IS NOT NULL AND business_id IS NOT NULL AS complete FROM {table})
LEFT JOIN (SELECT DISTINCT user_id, business_id, true AS in_other FROM {other_table})
    USING (user_id, business_id)
"""
    for table, other_table in (
        ("train_ratings", "test_ratings"),
        ("test_ratings", "train_ratings"),
    )
)

_DICTIONARY_CTES = """
ratings AS (
    SELECT 'train' AS source, * FROM train_ratings UNION ALL SELECT 'test', * FROM test_ratings
),
dictionary AS (
    SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS idx,
           bool_or(source = 'train') AS in_train, bool_or(source = 'test') AS in_test
    FROM (
        SELECT source, 'user' AS kind, user_id AS id FROM ratings
        UNION ALL SELECT source, 'business', business_id FROM ratings
    )
    WHERE id IS NOT NULL GROUP BY kind, id
)"""

ID_DICTIONARY = f"WITH {_DICTIONARY_CTES} SELECT * FROM dictionary"

ENCODED_RATINGS = f"""
WITH {_DICTIONARY_CTES}
SELECT source, seq, u.idx AS user_idx, b.idx AS business_idx,
       CASE WHEN stars BETWEEN 1 AND 5 THEN stars END AS stars
FROM ratings
LEFT JOIN dictionary u ON u.kind = 'user' AND u.id = user_id
LEFT JOIN dictionary b ON b.kind = 'business' AND b.id = business_id
"""
