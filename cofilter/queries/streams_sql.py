"""DuckDB reference SQL for the streaming output tables after all input has been processed."""

from cofilter.queries.common_sql import (
    BIAS_CTES,
    CATALOG_CTES,
    EDGES_WITH_FEED_CTE,
    FEED_CTE,
    MATRIX_CTES,
    OVERLAP_CTES,
    USABLE_RATINGS_CTE,
    build_bias_prediction_sql,
)
from cofilter.queries.neighborhood_sql import ITEM_CF_PREDICT

STREAM_RATINGS_INGEST = f"""
WITH {FEED_CTE}
SELECT rating_id, user_id, business_id, stars, rated_day,
       received_at > rating_time + INTERVAL 1 HOUR AS is_late
FROM feed
"""

STREAM_LATEST_RATINGS = f"""
WITH {FEED_CTE}
SELECT user_id, business_id, rating_id, stars, rating_time FROM feed
QUALIFY row_number() OVER (PARTITION BY user_id, business_id
                           ORDER BY rating_time DESC, rating_id DESC) = 1
"""

STREAM_BUSINESS_STATS = f"""
WITH {USABLE_RATINGS_CTE}, {FEED_CTE}
SELECT business_id, count(*) AS n_ratings, count(rating_id) AS n_new, avg(stars) AS mean_stars,
       count(*) <= 3 AS is_thin
FROM (SELECT * FROM usable UNION ALL BY NAME SELECT * FROM feed) GROUP BY ALL
"""

STREAM_WEEKLY_RATINGS = f"""
WITH {FEED_CTE}
SELECT business_id, rated_day - days_back::INT AS window_start, count(*) AS n_ratings,
       avg(stars) AS mean_stars
FROM feed, range(7) days(days_back) GROUP BY ALL
"""

STREAM_ERROR_MONITOR = f"""
WITH {MATRIX_CTES}, {BIAS_CTES}, {FEED_CTE}
SELECT rated_day, count(*) AS n_ratings, count(*) FILTER (is_fallback) AS n_cold,
       sqrt(avg((prediction - stars) ** 2)) AS rmse
FROM ({build_bias_prediction_sql("feed")}) GROUP BY ALL
"""

STREAM_FALLBACK_EXITS = f"""
WITH {MATRIX_CTES}, {FEED_CTE}
SELECT business_id, coalesce(n, 0) AS train_support, rating_id, received_at
FROM feed LEFT JOIN businesses USING (business_id)
QUALIFY train_support
      + row_number() OVER (PARTITION BY business_id ORDER BY received_at, rating_id) = 4
"""

STREAM_SIMILAR_PAIRS = (
    f"WITH {EDGES_WITH_FEED_CTE}, {OVERLAP_CTES} SELECT * FROM similar_pairs"
)

STREAM_SCORE_REQUESTS = ITEM_CF_PREDICT

STREAM_CATALOG_UPSERT = f"""
WITH {CATALOG_CTES}
SELECT business_id, arg_max(stars, seq) AS stars, max(seq) AS seq,
       list(stars ORDER BY seq DESC)[2] AS previous_stars, count(*) AS n_versions
FROM listings GROUP BY ALL
"""
