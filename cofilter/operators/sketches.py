"""Theta sketches and MinHash signatures of a business's raters, bounded in size at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import theta_sketch_agg, theta_sketch_estimate, xxhash64

from cofilter.functions.hashing import seeded_hashes
from cofilter.operators.minhash import N_HASHES, signature_agg
from cofilter.operators.pairs import BUSINESS_PAIR_KEYS
from cofilter.operators.ratings import select_interactions

# A theta sketch keeps the 2 ** 13 smallest hashes: exact up to that count, about 1% error above it.
SKETCH_BITS = 13

SKETCH_UNION_EXPR = f"theta_union_agg(sketch, {SKETCH_BITS})"


def build_rater_sketches(ratings: DataFrame) -> DataFrame:
    """Build a theta `sketch` of each business's raters, mergeable with `SKETCH_UNION_EXPR`."""
    sketch = theta_sketch_agg(xxhash64("user_id"), SKETCH_BITS)
    return (
        select_interactions(ratings).groupBy("business_id").agg(sketch.alias("sketch"))
    )


def estimate_raters(sketches: DataFrame) -> DataFrame:
    """Estimate each business's distinct rater count, `approx_raters`, from its sketch."""
    return sketches.select(
        "business_id", theta_sketch_estimate("sketch").alias("approx_raters")
    )


def compute_stable_signatures(
    ratings: DataFrame, n_hashes: int = N_HASHES
) -> DataFrame:
    """Compute MinHash signatures that depend only on a business's raters, so are safe to store."""
    signature = signature_agg(seeded_hashes("user_id", n_hashes))
    return select_interactions(ratings).groupBy("business_id").agg(signature)


def estimate_similarity(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of the pairs whose businesses both have a signature."""
    for side in (1, 2):
        side_signatures = signatures.selectExpr(
            f"business_id AS business_id_{side}", f"signature AS signature_{side}"
        )
        pairs = pairs.join(side_signatures, f"business_id_{side}")
    matching_hashes = "filter(signature_1, (value, k) -> value = signature_2[k])"
    return pairs.selectExpr(
        *BUSINESS_PAIR_KEYS,
        f"array_size({matching_hashes}) / array_size(signature_1) AS estimate",
    )
