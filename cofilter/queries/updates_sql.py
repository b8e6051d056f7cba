"""DuckDB SQL that fully recomputes the expected contents of the incrementally updated tables."""

from cofilter.queries.common_sql import (
    EDGES_CTE,
    EDGES_WITH_FEED_CTE,
    EXPORT_LINES_CTES,
    FEED_CTE,
    ITEM_CF_CTES,
    MATRIX_CTES,
    MEANS_AND_CELLS_CTES,
    OVERLAP_CTES,
    USABLE_RATINGS_CTE,
)

RATINGS_UPSERT = f"""
WITH {MATRIX_CTES}, {EXPORT_LINES_CTES},
incoming AS (
    SELECT user_id, business_id, arg_max(stars, seq) AS stars
    FROM export_lines WHERE status = 'accepted' GROUP BY ALL
)
SELECT user_id, business_id, coalesce(incoming.stars, cells.stars) AS stars,
       cells.stars AS old_stars,
       CASE WHEN cells.stars IS NULL THEN 'inserted'
            WHEN incoming.stars != cells.stars THEN 'updated' ELSE 'unchanged' END AS action
FROM cells FULL JOIN incoming USING (user_id, business_id)
"""

SIMILAR_PAIRS_REFRESH = f"""
SELECT business_id_1, business_id_2, a.similarity AS old_similarity, b.similarity AS new_similarity,
       CASE WHEN a.similarity IS NULL THEN 'added' WHEN b.similarity IS NULL THEN 'removed'
            WHEN a.similarity != b.similarity THEN 'updated' ELSE 'unchanged' END AS change
FROM (WITH {EDGES_CTE}, {OVERLAP_CTES} SELECT * FROM similar_pairs) a
FULL JOIN (WITH {EDGES_WITH_FEED_CTE}, {OVERLAP_CTES} SELECT * FROM similar_pairs) b
    USING (business_id_1, business_id_2)
"""

_PAIR_PREDICTIONS_SQL = f"""{MEANS_AND_CELLS_CTES}, {ITEM_CF_CTES}
SELECT user_id, business_id, min(prediction) AS prediction FROM item_cf GROUP BY ALL"""

ITEM_CF_REFRESH = f"""
SELECT user_id, business_id, a.prediction AS old_prediction, b.prediction AS new_prediction
FROM (WITH {USABLE_RATINGS_CTE}, {_PAIR_PREDICTIONS_SQL}) a
JOIN (
    WITH {FEED_CTE},
    earlier AS (WITH {USABLE_RATINGS_CTE} SELECT * FROM usable),
    usable AS (
        SELECT user_id, business_id, stars,
               row_number() OVER (ORDER BY seq NULLS LAST, rating_time, rating_id) AS seq
        FROM (SELECT * FROM earlier UNION ALL BY NAME SELECT * FROM feed)
    ), {_PAIR_PREDICTIONS_SQL}
) b USING (user_id, business_id)
"""
