"""Jaccard similarity queries over businesses (by raters) and users (by rated businesses)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cofilter.functions.ratings import USER
from cofilter.functions.scores import meets_threshold
from cofilter.operators import graph, jaccard, lsh_tuning, minhash, pairs, sketches
from cofilter.operators.neighbor_lists import most_similar_businesses
from cofilter.operators.threshold_sweep import sweep_thresholds
from cofilter.plans.similar_pairs import compare_pair_files, find_similar_pairs
from cofilter.runtime.scratch import materialize, new_scratch_path
from cofilter.runtime.session import run_concurrently
from cofilter.sources.outputs import SEPARATOR, write_table
from cofilter.sources.rating_files import get_data_rows, parse_rating_lines
from cofilter.sources.tables import read_train_test, read_table, read_train

_BUCKET_COLUMNS = ("band", "hashes[0] AS hash_1", "hashes[1] AS hash_2")


def similar_businesses_lsh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business pairs with Jaccard similarity >= 0.5 using MinHash LSH."""
    return find_similar_pairs(
        read_train(spark, data_dir), new_scratch_path(spark, "pairs")
    ).pairs


def similar_businesses_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all business pairs with Jaccard similarity >= 0.5 using exact search."""
    train = read_train(spark, data_dir)
    return find_similar_pairs(
        train, new_scratch_path(spark, "pairs"), banding=None
    ).pairs


def similar_businesses_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all similar business pairs directly from the raw rating export lines."""
    rows = materialize(
        get_data_rows(parse_rating_lines(read_table(spark, data_dir, "rating_lines")))
    )
    return find_similar_pairs(
        rows, new_scratch_path(spark, "pairs"), banding=None
    ).pairs


def similar_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with Jaccard similarity >= 0.5 among users who rated at least two businesses.

    Callers may tolerate false negatives, but the result is exact: one popular business would skew
    most users into the same MinHash buckets, so exact search is also faster here.
    """
    return jaccard.similar_pairs_exact(read_train(spark, data_dir), USER, min_size=2)


def top_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's top 10 neighbors by Jaccard similarity, with no minimum threshold."""
    return most_similar_businesses(read_train(spark, data_dir)).select(
        "business_id", "rank_no", "neighbor_id", "n_common", "similarity"
    )


def similar_business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the business similarity graph, such as duplicate listings."""
    return graph.find_similar_groups(read_train(spark, data_dir))


def well_rated_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core (k = 4) of the bipartite user-business graph."""
    return graph.find_k_core(read_train(spark, data_dir))


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-value MinHash signature for each business."""
    return minhash.compute_business_signatures(read_train(spark, data_dir))


def lsh_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's 20 LSH buckets, for use as a candidate lookup index."""
    bands = minhash.explode_bands(minhash_signatures(spark, data_dir))
    return bands.selectExpr("business_id", *_BUCKET_COLUMNS)


def lsh_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LSH buckets that contain at least two businesses, with their members."""
    buckets = minhash.find_colliding_buckets(read_train(spark, data_dir))
    return buckets.selectExpr(*_BUCKET_COLUMNS, "n_businesses", "businesses")


def lsh_bucket_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LSH buckets with collisions, with their members in sorted pages of 1000."""
    pages = minhash.paginate_buckets(read_train(spark, data_dir))
    return pages.selectExpr(*_BUCKET_COLUMNS, "page_no", "businesses", "n_businesses")


def lsh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate pairs that share an LSH bucket, with their exact Jaccard similarity."""
    return minhash.find_candidate_pairs(read_train(spark, data_dir))


def lsh_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candidate, true positive and false negative counts for LSH on affine signatures."""
    return lsh_tuning.recall_report(read_train(spark, data_dir))


def pair_file_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the approximate and exact pair files, then read them back and compare them."""
    train = read_train(spark, data_dir)
    approx_path = new_scratch_path(spark, "pairs")
    exact_path = new_scratch_path(spark, "pairs")
    run_concurrently(
        spark,
        lambda: find_similar_pairs(train, approx_path),
        lambda: find_similar_pairs(train, exact_path, banding=None),
    )
    return compare_pair_files(spark, approx_path, exact_path, SEPARATOR)


def lsh_banding_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate count and recall across five LSH band widths."""
    return lsh_tuning.banding_sweep(read_train(spark, data_dir))


def similarity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs, businesses and test rows covered at each similarity threshold."""
    return sweep_thresholds(*read_train_test(spark, data_dir))


def requested_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact rater overlap of each requested business pair."""
    overlap = pairs.compute_pair_overlap(
        _read_requested_pairs(spark, data_dir), read_train(spark, data_dir)
    )
    return overlap.withColumn("is_similar", meets_threshold())


def requested_pair_co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both ratings from each common rater of each requested business pair."""
    return pairs.join_co_ratings(
        _read_requested_pairs(spark, data_dir), read_train(spark, data_dir)
    )


def minhash_pair_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write business MinHash signatures and estimate requested pair similarity from them alone."""
    signatures = sketches.compute_stable_signatures(read_train(spark, data_dir))
    saved_signatures = write_table(signatures, new_scratch_path(spark, "signatures"))
    return sketches.estimate_similarity(
        _read_requested_pairs(spark, data_dir), saved_signatures
    )


def _read_requested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.deduplicate_pairs(read_table(spark, data_dir, "pair_requests"))
