"""Reference DuckDB SQL for the accuracy reports."""

from cofilter.queries.common_sql import (
    BIAS_CTES,
    CATALOG_CTES,
    EDGES_CTE,
    ITEM_CF_CTES,
    LABELLED_CTE,
    MATRIX_CTES,
    OVERLAP_CTES,
    RECOMMENDATION_CTES,
    USER_CF_CTES,
    build_bias_prediction_sql,
)

_NEIGHBOR_PREDICTION_CTES = ",".join(f"""
{model} AS (
    SELECT stars, coalesce(score, 3.8) AS prediction, score IS NULL AS is_fallback
    FROM test_ratings LEFT JOIN (
        SELECT business_id_1, sum(similarity * last_stars) / sum(similarity) AS score
        FROM overlap JOIN businesses ON business_id = business_id_2
        WHERE similarity {comparison} 0.5 GROUP BY ALL
    ) ON business_id = business_id_1
)""" for model, comparison in (("neighbor_strict", ">"), ("neighbor_inclusive", ">=")))

_ACCURACY_UNION_SQL = " UNION ALL ".join(
    f"""
SELECT '{model}' AS model, count(*) AS n_rows, count(*) FILTER (NOT is_fallback) AS n_scored,
       count(*) FILTER (is_fallback) AS n_fallback, sqrt(avg((prediction - stars) ** 2)) AS rmse,
       sqrt(avg((prediction - stars) ** 2) FILTER (NOT is_fallback)) AS rmse_scored
FROM {model} WHERE stars BETWEEN 1 AND 5"""
    for model in ("user_cf", "item_cf", "neighbor_strict", "neighbor_inclusive")
)

COMPARE_PREDICTORS = f"""
WITH {MATRIX_CTES}, {USER_CF_CTES}, {ITEM_CF_CTES}, {EDGES_CTE}, {OVERLAP_CTES}, {_NEIGHBOR_PREDICTION_CTES} {_ACCURACY_UNION_SQL}
"""

USER_CF_ERROR_HISTOGRAM = f"""
WITH {MATRIX_CTES}, {USER_CF_CTES},
errors AS (
    SELECT least(4, floor(round(abs(prediction - stars), 6))) AS error_bin
    FROM user_cf WHERE stars BETWEEN 1 AND 5
)
SELECT bin::INT AS bin, count(error_bin) AS n_rows,
       n_rows / nullif((SELECT count(*) FROM errors), 0) AS share
FROM range(5) bins(bin) LEFT JOIN errors ON error_bin = bin GROUP BY bin
"""

PREDICTION_BOUNDING_REPORT = f"""
WITH {MATRIX_CTES}, {ITEM_CF_CTES},
raw AS (SELECT stars, round(prediction, 6) AS p FROM item_cf WHERE stars BETWEEN 1 AND 5)
SELECT policy, count(*) FILTER (bounded != p) AS n_changed,
       sqrt(avg((bounded - stars) ** 2)) AS rmse
FROM (
    SELECT *, CASE policy WHEN 'none' THEN p
                          WHEN 'abs_cap' THEN least(5, abs(p))
                          WHEN 'reset_high' THEN CASE WHEN p > 5 THEN 3.8 ELSE p END
                          ELSE least(5, greatest(1, p)) END AS bounded
    FROM (VALUES ('none'), ('abs_cap'), ('reset_high'), ('clip')) policies(policy)
    LEFT JOIN raw ON true
)
GROUP BY ALL
"""

ERROR_BY_SUPPORT = f"""
WITH {MATRIX_CTES}, {ITEM_CF_CTES}
SELECT CASE WHEN u.n IS NULL THEN 'unseen' WHEN u.n <= 3 THEN 'thin' ELSE 'known' END AS user_class,
       CASE WHEN b.n IS NULL THEN 'unseen' WHEN b.n <= 3 THEN 'thin' ELSE 'known' END
           AS business_class,
       count(*) AS n_rows, avg(prediction - stars) AS mean_error,
       sqrt(avg((prediction - stars) ** 2)) AS rmse
FROM item_cf LEFT JOIN users u USING (user_id) LEFT JOIN businesses b USING (business_id)
WHERE stars BETWEEN 1 AND 5 GROUP BY ALL
"""

WORST_PREDICTED_BUSINESSES = f"""
WITH {MATRIX_CTES}, {ITEM_CF_CTES}
SELECT row_number() OVER (ORDER BY n_large DESC, business_id)::INT AS rank_no, *
FROM (
    SELECT business_id, count(*) AS n_rows,
           count(*) FILTER (round(abs(prediction - stars), 6) >= 2) AS n_large,
           sqrt(avg((prediction - stars) ** 2)) AS rmse
    FROM item_cf WHERE business_id IS NOT NULL AND stars BETWEEN 1 AND 5 GROUP BY ALL
)
WHERE n_large > 0 QUALIFY rank_no <= 100
"""

FALLBACK_SUPPORT_SWEEP = f"""
WITH {MATRIX_CTES}, {BIAS_CTES}, {CATALOG_CTES}, {LABELLED_CTE},
scored AS (
    SELECT p.stars, prediction, catalog.stars AS listed, coalesce(n, 0) AS support
    FROM ({build_bias_prediction_sql("labelled")}) p
    LEFT JOIN catalog USING (business_id) LEFT JOIN businesses USING (business_id)
)
SELECT max_support::INT AS max_support, count(replacement) AS n_replaced,
       sqrt(avg((coalesce(replacement, prediction) - stars) ** 2)) AS rmse
FROM (
    SELECT *, CASE WHEN support <= max_support THEN listed END AS replacement
    FROM range(11) supports(max_support) LEFT JOIN scored ON true
)
GROUP BY ALL
"""

RECOMMENDATION_HIT_RATE = f"""
WITH {MATRIX_CTES}, {RECOMMENDATION_CTES},
cutoffs (k) AS (VALUES (1), (5), (10)),
targets AS (
    SELECT DISTINCT user_id, business_id
    FROM test_ratings ANTI JOIN cells USING (user_id, business_id)
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 4 AND 5
),
per_user AS (
    SELECT k, user_id, count(*) AS n_targets, count(*) FILTER (rank_no <= k) AS hits
    FROM targets LEFT JOIN recommendations USING (user_id, business_id), cutoffs GROUP BY k, user_id
)
SELECT k, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       avg((hits > 0)::INT) AS hit_rate, n_hits / nullif(k * n_users, 0) AS precision_at_k,
       avg(hits / n_targets) AS recall_at_k
FROM cutoffs LEFT JOIN per_user USING (k) GROUP BY k
"""
