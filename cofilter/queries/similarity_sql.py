"""DuckDB reference SQL for the set similarity queries."""

from cofilter.queries.common_sql import (
    EDGES_CTE,
    EXPORT_LINES_CTES,
    MATRIX_CTES,
    OVERLAP_CTES,
)

SIMILAR_BUSINESSES_EXACT = (
    f"WITH {EDGES_CTE}, {OVERLAP_CTES} SELECT * FROM similar_pairs"
)

SIMILAR_BUSINESSES_FROM_FILES = f"""
WITH {EXPORT_LINES_CTES},
edges AS (
    SELECT DISTINCT user_id, business_id FROM export_lines
    WHERE status != 'header' AND user_id != '' AND business_id != ''
), {OVERLAP_CTES}
SELECT * FROM similar_pairs
"""

SIMILAR_USERS_APPROX = f"""
WITH {EDGES_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM edges QUALIFY size >= 2)
SELECT a.user_id AS user_id_1, b.user_id AS user_id_2,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.business_id = b.business_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING similarity >= 0.5
"""

TOP_SIMILAR_BUSINESSES = f"""
WITH {EDGES_CTE}, {OVERLAP_CTES}
SELECT business_id_1 AS business_id,
       row_number() OVER (PARTITION BY business_id_1
                          ORDER BY similarity DESC, business_id_2)::INT AS rank_no,
       business_id_2 AS neighbor_id, n_common, similarity
FROM overlap QUALIFY rank_no <= 10
"""

SIMILAR_BUSINESS_GROUPS = f"""
WITH RECURSIVE {EDGES_CTE}, {OVERLAP_CTES},
links AS (SELECT * FROM overlap WHERE similarity >= 0.5),
reachable (business_id, member) AS (
    SELECT business_id_1, business_id_1 FROM links
    UNION SELECT business_id, business_id_2 FROM reachable JOIN links ON member = business_id_1
)
SELECT business_id, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE business_id_1 = business_id) AS n_links
FROM reachable GROUP BY business_id
"""

WELL_RATED_CORE = f"""
WITH RECURSIVE {MATRIX_CTES},
peeling (step, user_id, business_id, is_settled) AS (
    SELECT 0, user_id, business_id, false FROM cells
    UNION ALL
    SELECT step + 1, user_id, business_id, bool_and(stays) OVER ()
    FROM (
        SELECT *, count(*) OVER (PARTITION BY user_id) >= 4
              AND count(*) OVER (PARTITION BY business_id) >= 4 AS stays
        FROM peeling WHERE NOT is_settled
    )
    QUALIFY stays
)
SELECT kind, id, count(*) FILTER (step = 0) AS n_links, count(*) FILTER (is_settled) AS n_core_links
FROM (
    SELECT *, 'user' AS kind, user_id AS id FROM peeling
    UNION ALL SELECT *, 'business', business_id FROM peeling
)
GROUP BY kind, id HAVING n_core_links > 0
"""

_MINHASH_CTES = f"""{EDGES_CTE},
primes AS (
    SELECT n, row_number() OVER (ORDER BY n) - 1 AS k, lead(n) OVER (ORDER BY n) AS following
    FROM range(277, 938) numbers(n)
    WHERE (n <= 367 OR n BETWEEN 541 AND 677 OR n >= 929)
      AND NOT EXISTS (SELECT 1 FROM range(2, 31) factors(factor) WHERE n % factor = 0)
),
numbered AS (
    SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS number, count(*) OVER () AS m
    FROM edges GROUP BY user_id
),
minima AS (
    SELECT business_id, k, min((n * number + following) % m) AS value
    FROM edges JOIN numbered USING (user_id) JOIN primes ON k < 40 GROUP BY ALL
),
bands AS (
    SELECT business_id, (k // 2)::INT AS band,
           arg_min(value, k) AS hash_1, arg_max(value, k) AS hash_2
    FROM minima GROUP BY ALL
)"""

MINHASH_SIGNATURES = f"""
WITH {_MINHASH_CTES} SELECT business_id, list(value ORDER BY k) AS signature FROM minima GROUP BY ALL
"""

LSH_BANDS = f"WITH {_MINHASH_CTES} SELECT * FROM bands"

LSH_BUCKETS = f"""
WITH {_MINHASH_CTES}
SELECT band, hash_1, hash_2, count(*) AS n_businesses,
       list(business_id ORDER BY business_id) AS businesses
FROM bands GROUP BY ALL HAVING n_businesses >= 2
"""

LSH_BUCKET_PAGES = f"""
WITH {_MINHASH_CTES}
SELECT band, hash_1, hash_2, page_no, list(business_id ORDER BY business_id) AS businesses,
       n_businesses
FROM (
    SELECT *, count(*) OVER bucket AS n_businesses,
           ((row_number() OVER (bucket ORDER BY business_id) - 1) // 1000)::INT AS page_no
    FROM bands WINDOW bucket AS (PARTITION BY band, hash_1, hash_2)
)
WHERE n_businesses >= 2 GROUP BY ALL
"""

_CANDIDATE_CTES = f"""{_MINHASH_CTES}, {OVERLAP_CTES},
candidates AS (
    SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, count(*)::INT AS n_bands
    FROM bands a JOIN bands b USING (band, hash_1, hash_2)
    WHERE a.business_id < b.business_id GROUP BY ALL
)"""

LSH_CANDIDATES = f"""
WITH {_CANDIDATE_CTES}
SELECT *, n_common / n_union AS similarity
FROM (
    SELECT c.*, coalesce(o.n_common, 0) AS n_common,
           a.size + b.size - coalesce(o.n_common, 0) AS n_union
    FROM candidates c
    LEFT JOIN overlap o USING (business_id_1, business_id_2)
    JOIN sizes a ON a.business_id = business_id_1
    JOIN sizes b ON b.business_id = business_id_2
)
"""

LSH_RECALL_REPORT = f"""
WITH {_CANDIDATE_CTES}
SELECT *, n_true - n_found AS n_missed, n_found / nullif(n_true, 0) AS recall,
       n_found / nullif(n_candidates, 0) AS candidate_precision
FROM (
    SELECT (SELECT count(*) FROM similar_pairs) AS n_true,
           (SELECT count(*) FROM candidates) AS n_candidates, count(*) AS n_found
    FROM candidates JOIN similar_pairs USING (business_id_1, business_id_2)
)
"""

LSH_BANDING_SWEEP = f"""
WITH {_MINHASH_CTES}, {OVERLAP_CTES},
widths (band_width) AS (VALUES (1), (2), (4), (5), (8)),
runs AS (
    SELECT band_width, business_id, k // band_width AS band, list(value ORDER BY k) AS hashes
    FROM minima, widths GROUP BY ALL
),
proposed AS (
    SELECT DISTINCT band_width, a.business_id AS business_id_1, b.business_id AS business_id_2
    FROM runs a JOIN runs b USING (band_width, band, hashes) WHERE a.business_id < b.business_id
)
SELECT *, n_found / nullif(n_true, 0) AS recall
FROM (
    SELECT band_width, 40 // band_width AS n_bands, count(business_id_1) AS n_candidates,
           (SELECT count(*) FROM similar_pairs) AS n_true, count(similarity) AS n_found
    FROM widths
    LEFT JOIN proposed USING (band_width)
    LEFT JOIN similar_pairs USING (business_id_1, business_id_2)
    GROUP BY band_width
)
"""

SIMILARITY_THRESHOLD_SWEEP = f"""
WITH {EDGES_CTE}, {OVERLAP_CTES},
thresholds AS (SELECT pct::INT AS threshold_pct FROM range(20, 101, 10) percents(pct)),
reaching AS (SELECT * FROM thresholds JOIN overlap ON n_common * 100 >= n_union * threshold_pct)
SELECT threshold_pct, count(business_id_1) // 2 AS n_pairs_at_least,
       count(*) FILTER (n_common * 100 > n_union * threshold_pct) // 2 AS n_pairs_above,
       count(DISTINCT business_id_1) AS n_businesses,
       (SELECT count(*) FROM test_ratings WHERE business_id IN (
            SELECT business_id_1 FROM reaching r WHERE r.threshold_pct = t.threshold_pct
       )) AS n_test_rows
FROM thresholds t LEFT JOIN reaching USING (threshold_pct) GROUP BY threshold_pct
"""

_REQUESTED_PAIRS_CTE = """
requested AS (
    SELECT least(business_id_1, business_id_2) AS business_id_1,
           greatest(business_id_1, business_id_2) AS business_id_2, count(*) AS n_requests
    FROM pair_requests r WHERE r.business_id_1 != r.business_id_2 GROUP BY ALL
)"""

REQUESTED_PAIR_OVERLAP = f"""
WITH {EDGES_CTE}, {OVERLAP_CTES}, {_REQUESTED_PAIRS_CTE}
SELECT *, n_common / nullif(n_union, 0) AS similarity,
       coalesce(similarity >= 0.5, false) AS is_similar
FROM (
    SELECT r.*, coalesce(o.n_common, 0) AS n_common,
           coalesce(a.size, 0) + coalesce(b.size, 0) - coalesce(o.n_common, 0) AS n_union
    FROM requested r
    LEFT JOIN overlap o USING (business_id_1, business_id_2)
    LEFT JOIN sizes a ON a.business_id = business_id_1
    LEFT JOIN sizes b ON b.business_id = business_id_2
)
"""

REQUESTED_PAIR_CO_RATINGS = f"""
WITH {MATRIX_CTES}, {_REQUESTED_PAIRS_CTE}
SELECT business_id_1, business_id_2, a.user_id, a.stars AS stars_1, b.stars AS stars_2
FROM requested
JOIN cells a ON a.business_id = business_id_1
JOIN cells b ON b.business_id = business_id_2 AND b.user_id = a.user_id
"""
