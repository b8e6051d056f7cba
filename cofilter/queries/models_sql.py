"""DuckDB reference SQL for the bias model and rater reliability queries."""

from cofilter.queries.common_sql import (
    BIAS_CTES,
    CATALOG_CTES,
    MATRIX_CTES,
    build_bias_prediction_sql,
)

BIAS_BASELINE_FIT = f"""
WITH {MATRIX_CTES}, {BIAS_CTES}
SELECT *, (SELECT mu FROM overall) AS overall_mean
FROM (
    SELECT 'user' AS kind, user_id AS id, n AS n_ratings, bias FROM user_bias_3
    UNION ALL SELECT 'business', business_id, n, bias FROM business_bias_3
)
"""

BIAS_BASELINE_PREDICT = f"""
WITH {MATRIX_CTES}, {BIAS_CTES}
SELECT seq, user_id, business_id, prediction, is_fallback FROM ({build_bias_prediction_sql("test_ratings")})
"""

NEW_USER_RECOMMENDATIONS = f"""
WITH {MATRIX_CTES}, {BIAS_CTES}, {CATALOG_CTES},
offers AS (
    SELECT DISTINCT business_id, stars, trim(document ->> '$.city', ' ') AS city,
           trim(unnest(string_split(document ->> '$.categories', ',')), ' ') AS category
    FROM catalog JOIN documents USING (seq)
    WHERE json_type(document, '$.is_open') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND try_cast((document ->> '$.is_open') AS DOUBLE) = 1
      AND json_type(document, '$.city') = 'VARCHAR'
      AND json_type(document, '$.categories') = 'VARCHAR'
),
scored AS (
    SELECT city, category, business_id,
           IF(n > 3, least(5, greatest(1, (SELECT mu FROM overall) + bias)), stars) AS score,
           IF(n > 3, 'model', 'catalog') AS source, coalesce(n, 0) AS n_ratings
    FROM offers LEFT JOIN business_bias_3 USING (business_id)
    WHERE city != '' AND category != ''
)
SELECT city, category,
       row_number() OVER (
           PARTITION BY city, category ORDER BY round(score, 9) DESC, n_ratings DESC, business_id
       )::INT AS rank_no,
       business_id, score, source, n_ratings
FROM scored QUALIFY rank_no <= 10
"""

_RELIABILITY_ITERATION_CTES = ", ".join(f"""
business_{n} AS MATERIALIZED (
    SELECT business_id, count(*), avg(stars), sum(score * stars) / sum(score) AS score
    FROM cells JOIN user_{n - 1} USING (user_id) GROUP BY business_id
),
user_{n} AS MATERIALIZED (
    SELECT user_id, count(*), avg(stars), (count(*) + 1) / (sum((stars - score) ** 2) + 1) AS score
    FROM cells JOIN business_{n} USING (business_id) GROUP BY user_id
)""" for n in range(1, 11))

RATER_RELIABILITY_SCORES = f"""
WITH {MATRIX_CTES}, user_0 AS (SELECT user_id, 1 AS score FROM users), {_RELIABILITY_ITERATION_CTES}
FROM (SELECT 'user', * FROM user_10 UNION ALL SELECT 'business', * FROM business_10)
    AS scores(kind, id, n_ratings, mean_stars, score)
"""
