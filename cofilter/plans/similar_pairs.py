"""Jobs that find business pairs with similar rater sets and write them to a sorted file."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cofilter.functions.scores import SIMILAR
from cofilter.operators.evaluation import compute_pair_precision_recall
from cofilter.operators.jaccard import similar_pairs_exact
from cofilter.operators.minhash import Banding, similar_pairs_lsh
from cofilter.operators.pairs import BUSINESS_PAIR_KEYS, deduplicate_pairs
from cofilter.runtime.scratch import materialize
from cofilter.sources.outputs import (
    SEPARATOR,
    check_replaceable,
    read_pair_file,
    write_pair_file,
    write_summary,
)
from cofilter.sources.rating_files import read_ratings_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PairRun:
    """The pairs written by a run and their count."""

    pairs: DataFrame
    n_pairs: int


def find_similar_pairs(
    ratings: DataFrame,
    output: str,
    banding: Banding | None = Banding(),
    threshold: float = SIMILAR,
    separator: str = SEPARATOR,
) -> PairRun:
    """Write the pair file using MinHash LSH, or an exact search if `banding` is None."""
    if banding:
        pairs = materialize(similar_pairs_lsh(ratings, threshold, banding))
    else:
        pairs = materialize(similar_pairs_exact(ratings, threshold=threshold))
    write_pair_file(pairs, output, separator)
    run = PairRun(pairs, pairs.count())
    write_summary(ratings.sparkSession, output, {"n_pairs": run.n_pairs})
    log.info("Wrote %d similar pairs to %s", run.n_pairs, output)
    return run


def find_similar_pairs_in_csv(
    spark: SparkSession,
    ratings_csv: str,
    output: str,
    banding: Banding | None = Banding(),
    threshold: float = SIMILAR,
    separator: str = SEPARATOR,
) -> PairRun:
    """Run `find_similar_pairs` on a ratings CSV file or a directory of them."""
    check_replaceable(spark, output)
    ratings = read_ratings_csv(spark, ratings_csv)
    return find_similar_pairs(ratings, output, banding, threshold, separator)


def compare_pair_files(
    spark: SparkSession,
    predicted_path: str,
    truth_path: str,
    separator: str | None = None,
) -> DataFrame:
    """Compute the precision and recall of a pair file against a ground-truth pair file."""
    pair_dfs = (
        deduplicate_pairs(read_pair_file(spark, path, separator))
        for path in (predicted_path, truth_path)
    )
    return compute_pair_precision_recall(*pair_dfs, BUSINESS_PAIR_KEYS)
