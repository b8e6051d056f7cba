"""DuckDB reference SQL for the neighborhood-based collaborative filtering queries."""

from cofilter.queries.common_sql import (
    CATALOG_CTES,
    EDGES_CTE,
    ITEM_CF_CTES,
    MATRIX_CTES,
    OVERLAP_CTES,
    RECOMMENDATION_CTES,
    USER_CF_CTES,
    build_neighbor_prediction_sql,
)

USER_CF_PREDICT = f"""
WITH {MATRIX_CTES}, {USER_CF_CTES} SELECT seq, user_id, business_id, prediction, is_fallback FROM user_cf
"""

ITEM_CF_PREDICT = f"""
WITH {MATRIX_CTES}, {ITEM_CF_CTES} SELECT seq, user_id, business_id, prediction, is_fallback FROM item_cf
"""

_TOP_TWENTY = """
WHERE weight > 0
QUALIFY row_number() OVER (PARTITION BY seq
                           ORDER BY round(weight, 9) DESC, n_common DESC, neighbor_id) <= 20"""

ITEM_CF_TOP_K_PREDICT = f"""
WITH {MATRIX_CTES}, {ITEM_CF_CTES}, chosen AS (SELECT * FROM business_neighbors {_TOP_TWENTY})
SELECT seq, user_id, business_id, prediction, n_neighbors::INT AS n_neighbors
FROM ({build_neighbor_prediction_sql("chosen")})
"""

USER_CF_TOP_K_PREDICT = f"""
WITH {MATRIX_CTES}, {USER_CF_CTES}, chosen AS (SELECT * FROM user_neighbors {_TOP_TWENTY})
SELECT seq, user_id, business_id, prediction, n_neighbors::INT AS n_neighbors
FROM ({build_neighbor_prediction_sql("chosen", "coalesce(u.mean, 3.5)")})
"""

ITEM_CF_SIMILAR_ONLY_PREDICT = f"""
WITH {MATRIX_CTES}, {ITEM_CF_CTES}, edges AS (SELECT user_id, business_id FROM cells), {OVERLAP_CTES},
chosen AS (
    SELECT n.* FROM business_neighbors n
    JOIN overlap ON business_id_1 = id AND business_id_2 = neighbor_id WHERE similarity >= 0.5
)
SELECT seq, user_id, business_id, prediction, n_neighbors FROM ({build_neighbor_prediction_sql("chosen")})
"""

ITEM_CF_CATALOG_FALLBACK = f"""
WITH {MATRIX_CTES}, {ITEM_CF_CTES}, {CATALOG_CTES},
thin AS (SELECT * FROM catalog LEFT JOIN businesses USING (business_id) WHERE coalesce(n, 0) <= 3)
SELECT item_cf.seq, user_id, business_id, coalesce(thin.stars, prediction) AS prediction,
       CASE WHEN thin.stars IS NULL THEN 'model' ELSE 'catalog' END AS source
FROM item_cf LEFT JOIN thin USING (business_id)
"""

ITEM_CF_EXPLANATIONS = f"""
WITH {MATRIX_CTES}, {ITEM_CF_CTES}
SELECT seq,
       row_number() OVER (PARTITION BY seq
                          ORDER BY round(abs(contribution), 9) DESC, neighbor_id)::INT AS rank_no,
       neighbor_id, weight, contribution
FROM (
    SELECT *, weight * deviation / sum(abs(weight)) OVER (PARTITION BY seq) AS contribution
    FROM business_neighbors WHERE weight != 0
)
QUALIFY rank_no <= 3
"""

BUSINESS_PAIR_WEIGHTS = f"""
WITH {MATRIX_CTES}, {ITEM_CF_CTES}
SELECT id AS business_id_1, neighbor_id AS business_id_2, n_common, weight
FROM business_weights WHERE id < neighbor_id
"""

USER_PAIR_WEIGHTS = f"""
WITH {MATRIX_CTES}, {USER_CF_CTES}
SELECT DISTINCT id AS user_id, neighbor_id, n_common, weight FROM user_neighbors
"""

TOP_SIMILAR_USERS = f"""
WITH {MATRIX_CTES}, {USER_CF_CTES}
SELECT id AS user_id,
       row_number() OVER (PARTITION BY id
                          ORDER BY round(weight, 9) DESC, n_common DESC, neighbor_id)::INT
           AS rank_no,
       neighbor_id, n_common, weight
FROM user_weights WHERE n_common >= 2 AND weight > 0 QUALIFY rank_no <= 10
"""

NEIGHBOR_BUSINESS_SCORES = f"""
WITH {MATRIX_CTES}, {EDGES_CTE}, {OVERLAP_CTES}
SELECT business_id_1 AS business_id, count(*) AS n_neighbors, sum(similarity) AS total_similarity,
       sum(similarity * last_stars) / sum(similarity) AS last_rating_score,
       sum(similarity * mean) / sum(similarity) AS mean_rating_score
FROM overlap JOIN businesses b ON b.business_id = business_id_2
WHERE similarity >= 0.5 GROUP BY business_id_1
"""

NEIGHBOR_RECOMMENDATIONS = (
    f"WITH {MATRIX_CTES}, {RECOMMENDATION_CTES} SELECT * FROM recommendations"
)
