"""Common table expressions (CTEs) shared by the reference SQL queries.

The SQL is written for clarity, not performance.
"""

USABLE_RATINGS_CTE = """
usable AS (
    SELECT * FROM train_ratings
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
)"""

LABELLED_CTE = "labelled AS (SELECT * FROM test_ratings WHERE stars BETWEEN 1 AND 5)"

# Depends on the `usable` CTE.
MEANS_AND_CELLS_CTES = """
users AS (SELECT user_id, count(*) AS n, avg(stars) AS mean FROM usable GROUP BY ALL),
businesses AS (
    SELECT business_id, count(*) AS n, avg(stars) AS mean, arg_max(stars, seq) AS last_stars
    FROM usable GROUP BY ALL
),
cells AS (
    SELECT user_id, business_id, arg_max(stars, seq) AS stars, max(seq) AS seq, count(*) AS n
    FROM usable GROUP BY ALL
)"""

MATRIX_CTES = f"{USABLE_RATINGS_CTE}, {MEANS_AND_CELLS_CTES}"

FEED_CTE = """
feed AS (
    SELECT DISTINCT *,
           coalesce(rated_at, received_at) AS rating_time,
           make_timestamp(epoch_us(coalesce(rated_at, received_at)))::DATE AS rated_day
    FROM rating_feed
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
)"""

CATALOG_CTES = """
documents AS (SELECT seq, CASE WHEN json_valid(line) THEN line END AS document FROM catalog_lines),
listings AS (
    SELECT seq, (document ->> '$.business_id') AS business_id,
           try_cast((document ->> '$.stars') AS DOUBLE) AS stars
    FROM documents
    WHERE json_type(document, '$.business_id') = 'VARCHAR'
      AND json_type(document, '$.stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND stars BETWEEN 1 AND 5
),
catalog AS (
    SELECT business_id, arg_max(stars, seq) AS stars, max(seq) AS seq FROM listings GROUP BY ALL
)"""

EXPORT_LINES_CTES = """
split_lines AS (
    SELECT *,
           [trim(field, ' ' || chr(9) || chr(13)) FOR field IN string_split(line, ',')] AS fields,
           seq = min(seq) OVER file OR line = first_value(line) OVER file AS is_header
    FROM rating_lines WINDOW file AS (PARTITION BY file_name ORDER BY seq)
),
export_lines AS (
    SELECT seq, file_name, fields[1] AS user_id, fields[2] AS business_id,
           try_cast(fields[3] AS DOUBLE) AS stars,
           CASE WHEN is_header THEN 'header'
                WHEN line IS NULL OR fields = [''] THEN 'blank'
                WHEN len(fields) < 3 THEN 'short'
                WHEN fields[1] = '' OR fields[2] = '' THEN 'missing_id'
                WHEN regexp_full_match(fields[3], '[0-9]+([.][0-9]+)?') AND stars BETWEEN 1 AND 5
                    THEN 'accepted'
                ELSE 'bad_stars' END AS status
    FROM split_lines
)"""

EDGES_CTE = """
edges AS (
    SELECT DISTINCT user_id, business_id FROM train_ratings
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL
)"""

EDGES_WITH_FEED_CTE = """
edges AS (
    SELECT * FROM (
        SELECT user_id, business_id FROM train_ratings
        UNION SELECT user_id, business_id FROM rating_feed
    )
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL
)"""

# Depends on the `edges` CTE. `overlap` contains every co-rated business pair in both directions.
OVERLAP_CTES = """
sizes AS (SELECT business_id, count(*) AS size FROM edges GROUP BY ALL),
overlap AS (
    SELECT business_id_1, business_id_2, n_common,
           a.size + b.size - n_common AS n_union, n_common / n_union AS similarity
    FROM (
        SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, count(*) AS n_common
        FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.business_id != b.business_id
        GROUP BY ALL
    )
    JOIN sizes a ON a.business_id = business_id_1
    JOIN sizes b ON b.business_id = business_id_2
),
similar_pairs AS (
    SELECT business_id_1, business_id_2, similarity FROM overlap
    WHERE business_id_1 < business_id_2 AND 2 * n_common >= n_union
)"""


def _neighbors(kind: str, other_kind: str) -> str:
    return f"""
{kind}_deviations AS (
    SELECT user_id, business_id, stars - mean AS deviation
    FROM cells JOIN {"users" if kind == "user" else "businesses"} USING ({kind}_id)
),
{kind}_weights AS (
    SELECT id, neighbor_id, n_common, CASE WHEN abs(w) >= 1e-12 THEN w ELSE 0 END AS weight
    FROM (
        SELECT a.{kind}_id AS id, b.{kind}_id AS neighbor_id, count(*) AS n_common,
               sum(a.deviation * b.deviation)
                   / nullif(sqrt(sum(a.deviation ** 2)) * sqrt(sum(b.deviation ** 2)), 0) AS w
        FROM {kind}_deviations a JOIN {kind}_deviations b
          ON a.{other_kind}_id = b.{other_kind}_id AND a.{kind}_id != b.{kind}_id
        GROUP BY ALL
    )
),
{kind}_neighbors AS (
    SELECT t.seq, w.*, d.deviation
    FROM test_ratings t
    JOIN {kind}_deviations d USING ({other_kind}_id)
    JOIN {kind}_weights w ON w.id = t.{kind}_id AND w.neighbor_id = d.{kind}_id
)"""


def build_neighbor_prediction_sql(
    neighbors_table: str, baseline_expr: str = "coalesce(b.mean, u.mean, 3.5)"
) -> str:
    """Build SQL that predicts each test row from its neighbours; the default baseline is item-based."""
    return f"""
    SELECT t.*, {baseline_expr} + coalesce(shift, 0) AS prediction, shift IS NULL AS is_fallback,
           coalesce(n_neighbors, 0) AS n_neighbors
    FROM test_ratings t
    LEFT JOIN users u USING (user_id)
    LEFT JOIN businesses b USING (business_id)
    LEFT JOIN (
        SELECT seq, sum(weight * deviation) / sum(abs(weight)) AS shift, count(*) AS n_neighbors
        FROM {neighbors_table} WHERE weight != 0 GROUP BY ALL
    ) USING (seq)"""


# `ITEM_CF_CTES`, `USER_CF_CTES` and `BIAS_CTES` depend on `MATRIX_CTES`.
ITEM_CF_CTES = f"""{_neighbors("business", "user")},
item_cf AS ({build_neighbor_prediction_sql("business_neighbors")})"""

USER_CF_CTES = f"""{_neighbors("user", "business")},
user_cf AS ({build_neighbor_prediction_sql("user_neighbors", "coalesce(u.mean, 3.5)")})"""

_BIAS_ITERATION_CTES = ",".join(f"""
business_bias_{iteration} AS (
    SELECT business_id, count(*) AS n, avg(residual - bias) / 1.17 AS bias
    FROM centred JOIN user_bias_{iteration - 1} USING (user_id) GROUP BY ALL
),
user_bias_{iteration} AS (
    SELECT user_id, count(*) AS n, avg(residual - bias) / 1.17 AS bias
    FROM centred JOIN business_bias_{iteration} USING (business_id) GROUP BY ALL
)""" for iteration in (1, 2, 3))

BIAS_CTES = f"""
overall AS (SELECT avg(stars) AS mu FROM usable),
centred AS (SELECT user_id, business_id, stars - (SELECT mu FROM overall) AS residual FROM usable),
user_bias_0 AS (SELECT user_id, 0 AS bias FROM users), {_BIAS_ITERATION_CTES}"""


def build_bias_prediction_sql(pairs_table: str) -> str:
    """Build SQL that predicts each row of `pairs_table` using `BIAS_CTES`."""
    return f"""
    SELECT p.*, u.bias IS NULL OR b.bias IS NULL AS is_fallback,
           least(5, greatest(1,
               (SELECT mu FROM overall) + coalesce(u.bias, 0) + coalesce(b.bias, 0))) AS prediction
    FROM {pairs_table} p
    LEFT JOIN user_bias_3 u USING (user_id)
    LEFT JOIN business_bias_3 b USING (business_id)"""


# Depends on `MATRIX_CTES`.
RECOMMENDATION_CTES = f"""
edges AS (SELECT user_id, business_id FROM cells), {OVERLAP_CTES},
lists AS (
    SELECT * FROM overlap
    QUALIFY row_number() OVER (PARTITION BY business_id_1
                               ORDER BY similarity DESC, business_id_2) <= 10
),
proposals AS (
    SELECT user_id, business_id_2 AS business_id, sum(similarity) AS score, count(*) AS n_sources
    FROM cells JOIN lists ON cells.business_id = business_id_1 WHERE stars >= 4
    GROUP BY user_id, business_id_2
),
recommendations AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id
                              ORDER BY round(score, 9) DESC, business_id)::INT AS rank_no,
           business_id, score, n_sources
    FROM proposals ANTI JOIN cells USING (user_id, business_id)
    QUALIFY rank_no <= 10
)"""
