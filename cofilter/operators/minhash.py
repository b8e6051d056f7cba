"""MinHash signatures and approximate search for similar businesses using LSH banding.

Two sets agree on a MinHash value with a probability equal to their Jaccard similarity J (Broder
1997). With `n_bands` bands of `band_width` values, they collide in at least one band, and become a
candidate, with probability `1 - (1 - J ** band_width) ** n_bands`: 99.7% at J = 0.5 by default.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    xxhash64,
)

from cofilter.functions.hashing import affine_hashes, seeded_hashes
from cofilter.functions.ratings import USER
from cofilter.functions.scores import SIMILAR, jaccard
from cofilter.operators.ids import add_dense_index, get_distinct_ids
from cofilter.operators.jaccard import (
    find_exact_candidates,
    expand_to_id_pairs,
    verified,
)
from cofilter.operators.ordering import paginate
from cofilter.operators.pairs import BUSINESS_PAIR_KEYS
from cofilter.operators.ratings import PAGE_SIZE, select_interactions
from cofilter.operators.sets import SetFamily
from cofilter.operators.tiling import tiled_join
from cofilter.runtime.scratch import materialize

N_HASHES = 40

# Maximum number of distinct sets in a bucket whose pairs are enumerated with a self-join.
CROWDED_BUCKET = 256

BUCKET = ["band", "hashes"]


@dataclass(frozen=True)
class Banding:
    """Settings for a signature that is split into `n_bands` bands of `band_width` values each.

    `affine` hashes can be reproduced in any other tool, which suits exports and reports. They are
    not independent of each other, and miss several times more pairs than the default hashes.
    """

    n_bands: int = 20
    band_width: int = 2
    affine: bool = False

    def __post_init__(self) -> None:
        if self.n_bands < 1 or self.band_width < 1:
            raise ValueError("n_bands and band_width must be at least 1")

    @property
    def n_hashes(self) -> int:
        """The length of the signature."""
        return self.n_bands * self.band_width

    def hashes(self, index_col: str, n_users: int) -> list[Column]:
        """Return the hash expressions for a column of user indexes from 0 to `n_users - 1`."""
        if self.affine:
            return affine_hashes(index_col, n_users, self.n_hashes)
        return seeded_hashes(index_col, self.n_hashes)

    def first_shared_band(self) -> str:
        """Return SQL for the first band where `signature_1` and `signature_2` match, or null."""
        hash_matches = [
            f"signature_1[{k}] = signature_2[{k}]" for k in range(self.n_hashes)
        ]
        cases = (
            f"WHEN {' AND '.join(hash_matches[band * self.band_width :][: self.band_width])} THEN {band}"
            for band in range(self.n_bands)
        )
        return f"CASE {' '.join(cases)} END"


AFFINE_BANDING = Banding(affine=True)


def signature_agg(hashes: Sequence[Column]) -> Column:
    """Aggregate a group's rows into a MinHash `signature`: the minimum of each hash."""
    return array(*(F.min(hash_col) for hash_col in hashes)).alias("signature")


def compute_business_signatures(
    ratings: DataFrame, banding: Banding = AFFINE_BANDING
) -> DataFrame:
    """Compute each business's `signature` by hashing its raters' indexes, assigned in id order."""
    interactions = select_interactions(ratings)
    users = add_dense_index(get_distinct_ids(interactions, USER)).withColumnRenamed(
        "id", "user_id"
    )
    signature = signature_agg(banding.hashes("idx", users.count()))
    return interactions.join(users, "user_id").groupBy("business_id").agg(signature)


def compute_set_signatures(family: SetFamily, banding: Banding) -> DataFrame:
    """Materialize the same signatures as `compute_business_signatures`, one per distinct set."""
    signature = signature_agg(banding.hashes("number", family.n_elements))
    return materialize(
        family.element_numbers().groupBy("set_no", "size", "copies").agg(signature)
    )


def compute_set_bands(signatures: DataFrame, banding: Banding) -> DataFrame:
    """Explode set signatures into bands, with a band hash as `digest` and the full `signature`."""
    bands = explode_bands(signatures.withColumn("whole", col("signature")), banding)
    return bands.withColumnRenamed("whole", "signature").withColumn(
        "digest", xxhash64(*BUCKET)
    )


def join_signatures(set_pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Add `signature_1` and `signature_2` by joining on `set_1` and `set_2`."""
    for side in (1, 2):
        side_signatures = signatures.selectExpr(
            f"set_no AS set_{side}", f"signature AS signature_{side}"
        )
        set_pairs = set_pairs.join(side_signatures, f"set_{side}")
    return set_pairs


def explode_bands(
    signatures: DataFrame, banding: Banding = AFFINE_BANDING
) -> DataFrame:
    """Replace `signature` with one row per `band`, which holds that band's `hashes`."""
    width = banding.band_width
    slices = (
        f"slice(signature, {band * width + 1}, {width})"
        for band in range(banding.n_bands)
    )
    bands_expr = f"posexplode(array({', '.join(slices)})) AS (band, hashes)"
    return signatures.selectExpr("*", bands_expr).drop("signature")


def _find_buckets_larger_than(
    bands: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    return materialize(
        bands.groupBy(*keys).count().filter(f"count > {n_rows}").drop("count")
    )


def _filter_colliding_bands(ratings: DataFrame, banding: Banding) -> DataFrame:
    bands = explode_bands(
        materialize(compute_business_signatures(ratings, banding)), banding
    )
    return bands.join(_find_buckets_larger_than(bands, BUCKET, 1), BUCKET, "left_semi")


def find_colliding_buckets(
    ratings: DataFrame, banding: Banding = AFFINE_BANDING
) -> DataFrame:
    """Return one row per bucket of two or more businesses, with an array of all its members.

    Row size is unbounded. Use `paginate_buckets` for skewed data, such as one user rating everything.
    """
    return (
        _filter_colliding_bands(ratings, banding)
        .groupBy(*BUCKET)
        .agg(
            count("*").alias("n_businesses"),
            sort_array(collect_list("business_id")).alias("businesses"),
        )
    )


def paginate_buckets(
    ratings: DataFrame, banding: Banding = AFFINE_BANDING, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the buckets of two or more businesses, with one row per page of members."""
    pages = paginate(
        _filter_colliding_bands(ratings, banding), BUCKET, ["business_id"], page_size
    )
    return pages.selectExpr(
        *BUCKET,
        "page_no",
        "entries.business_id AS businesses",
        "group_size AS n_businesses",
    )


def find_band_collisions(
    bands: DataFrame,
    keys: Sequence[str] = ("digest", *BUCKET),
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Return one row per band in which two different sets collide, with `set_1 < set_2`.

    The digest is the first join key because it sorts fast. Joining on it alone may produce false
    positives from hash collisions.
    """
    payload_cols = [
        name for name in bands.columns if name not in ("set_no", "digest", *BUCKET)
    ]
    left, right = (
        bands.selectExpr(
            *keys,
            f"set_no AS set_{side}",
            *(f"{c} AS {c}_{side}" for c in payload_cols),
        )
        for side in (1, 2)
    )
    return tiled_join(left, right, keys, max_bucket_size).filter("set_1 < set_2")


def find_lsh_set_pairs(
    family: SetFamily, threshold: float = SIMILAR, banding: Banding = Banding()
) -> DataFrame:
    """Return the set pairs that reach `threshold` and collide in a band, with their exact overlap.

    One very active user can put most sets into one bucket. Such hot buckets are not self-joined.
    Instead, the exact prefix filter generates their candidates, and only those that collide in a
    band are kept. The result therefore does not depend on which buckets count as hot.
    """
    signatures = compute_set_signatures(family, banding)
    bands = compute_set_bands(signatures, banding)
    hot_buckets = _find_buckets_larger_than(bands, ["digest"], CROWDED_BUCKET)
    regular_bands = bands.join(hot_buckets, "digest", "left_anti").hint("merge")
    candidates = (
        find_band_collisions(regular_bands, ["digest"], CROWDED_BUCKET)
        .filter(
            f"least(size_1, size_2) >= floor(greatest(size_1, size_2) * {threshold})"
        )
        .select("set_1", "set_2")
    )
    if not hot_buckets.isEmpty():
        hot_bucket_sets = (
            bands.join(hot_buckets, "digest", "left_semi").select("set_no").distinct()
        )
        pages = family.pages.join(materialize(hot_bucket_sets), "set_no", "left_semi")
        prefix_candidates = join_signatures(
            find_exact_candidates(pages, threshold), signatures
        )
        candidates = candidates.unionByName(
            prefix_candidates.filter(
                f"{banding.first_shared_band()} IS NOT NULL"
            ).selectExpr(
                "least(set_1, set_2) AS set_1", "greatest(set_1, set_2) AS set_2"
            )
        )
    return verified(family, candidates.distinct(), threshold)


def similar_pairs_lsh(
    ratings: DataFrame, threshold: float = SIMILAR, banding: Banding = Banding()
) -> DataFrame:
    """Return business pairs that reach `threshold`. May miss a few, but has no false positives."""
    family = SetFamily.of(ratings)
    return expand_to_id_pairs(family, find_lsh_set_pairs(family, threshold, banding))


def find_candidate_set_pairs(family: SetFamily, banding: Banding) -> DataFrame:
    """Return every set pair that collides in a band, with its number of collisions as `n_bands`."""
    bands = compute_set_bands(compute_set_signatures(family, banding), banding)
    colliding = (
        find_band_collisions(bands)
        .groupBy("set_1", "set_2")
        .agg(expr("int(count(*)) AS n_bands"))
    )
    identical = family.identical_pairs().withColumn("n_bands", lit(banding.n_bands))
    return materialize(family.measure(colliding).unionByName(identical))


def find_candidate_pairs(
    ratings: DataFrame, banding: Banding = AFFINE_BANDING
) -> DataFrame:
    """Return every LSH candidate pair of businesses, with its exact overlap."""
    family = SetFamily.of(ratings)
    return family.id_pairs(find_candidate_set_pairs(family, banding)).select(
        *BUSINESS_PAIR_KEYS,
        "n_bands",
        "n_common",
        "n_union",
        jaccard().alias("similarity"),
    )
