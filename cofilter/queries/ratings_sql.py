"""DuckDB reference SQL for the rating statistics and rating set queries."""

from cofilter.queries.common_sql import EDGES_CTE, MATRIX_CTES, USABLE_RATINGS_CTE

USER_RATING_STATS = f"""
WITH {USABLE_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, sum(stars) AS total_stars, avg(stars) AS mean_stars,
       count(DISTINCT business_id) AS n_businesses
FROM usable GROUP BY ALL
"""

BUSINESS_RATING_STATS = f"""
WITH {USABLE_RATINGS_CTE}
SELECT business_id, count(*) AS n_ratings, sum(stars) AS total_stars, avg(stars) AS mean_stars,
       count(DISTINCT user_id) AS n_raters, arg_max(stars, seq) AS last_stars,
       count(*) <= 3 AS is_thin
FROM usable GROUP BY ALL
"""

LATEST_RATINGS = f"""
WITH {MATRIX_CTES}
SELECT user_id, business_id, seq, stars, cells.n AS n_ratings,
       stars - users.mean AS user_deviation, stars - businesses.mean AS business_deviation
FROM cells JOIN users USING (user_id) JOIN businesses USING (business_id)
"""

BUSINESS_RATER_SETS = f"""
WITH {EDGES_CTE}
SELECT business_id, page_no, list(user_id ORDER BY user_id) AS raters, n_raters
FROM (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS n_raters,
           ((row_number() OVER (PARTITION BY business_id ORDER BY user_id) - 1) // 1000)::INT
               AS page_no
    FROM edges
)
GROUP BY ALL
"""

USER_BUSINESS_SETS = f"""
WITH {MATRIX_CTES}
SELECT user_id, count(*) AS n_businesses, list(business_id ORDER BY business_id) AS businesses,
       list(stars ORDER BY business_id) AS latest_stars
FROM cells GROUP BY ALL
"""

USER_BUSINESS_PAGES = f"""
WITH {MATRIX_CTES}
SELECT user_id, page_no, list(business_id ORDER BY business_id) AS businesses,
       list(stars ORDER BY business_id) AS latest_stars, n_businesses
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n_businesses,
           ((row_number() OVER (PARTITION BY user_id ORDER BY business_id) - 1) // 1000)::INT
               AS page_no
    FROM cells
)
GROUP BY ALL
"""

COLD_START_CASES = f"""
WITH {MATRIX_CTES}
SELECT t.seq, user_id, business_id,
       coalesce(users.n, 0) AS user_support, coalesce(businesses.n, 0) AS business_support,
       CASE WHEN user_support = 0 AND business_support = 0 THEN 'both_new'
            WHEN user_support = 0 THEN 'new_user'
            WHEN business_support = 0 THEN 'new_business' ELSE 'warm' END AS start_case,
       cells.n IS NOT NULL AS pair_in_train
FROM test_ratings t
LEFT JOIN users USING (user_id)
LEFT JOIN businesses USING (business_id)
LEFT JOIN cells USING (user_id, business_id)
"""

SUPPORT_DISTRIBUTION = f"""
WITH {MATRIX_CTES}
SELECT kind, (2 ** floor(log2(n + 0.5)))::BIGINT AS support_from, count(*) AS n_ids,
       sum(n)::BIGINT AS n_ratings, max(n) AS max_support,
       sum(n) / (SELECT count(*) FROM usable) AS rating_share
FROM (SELECT 'user' AS kind, n FROM users UNION ALL SELECT 'business', n FROM businesses)
GROUP BY kind, support_from
"""
