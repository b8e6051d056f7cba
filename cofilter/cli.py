"""The command line. Each command runs one job and prints its key figures as a line of JSON."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from cofilter.functions.ratings import THIN_SUPPORT
from cofilter.functions.scores import BOUNDING_POLICIES, SIMILAR, as_fraction
from cofilter.models import retrieval
from cofilter.models.biases import fit_biases
from cofilter.models.factors import continue_training, fit_factors, fold_in_users
from cofilter.models.rating_model import BIASED_FACTORS, UNBIASED_MF_CONFIG, RatingModel
from cofilter.operators.minhash import Banding
from cofilter.operators.neighbor_lists import LIST_LENGTH
from cofilter.plans import loading, predict
from cofilter.plans.refresh import CurrentRatings
from cofilter.plans.similar_pairs import compare_pair_files, find_similar_pairs_in_csv
from cofilter.queries import get_all_queries, streams
from cofilter.runtime.scratch import scratch_scope
from cofilter.runtime.session import (
    set_default_jvm_environment,
    default_settings,
    get_local_settings,
    session_builder,
)
from cofilter.sources.outputs import SEPARATOR, write_table
from cofilter.sources.rating_files import read_ratings_csv
from cofilter.sources.text import read_lines

Metrics = dict[str, Any]

_TRAINERS = {
    "biases": fit_biases,
    "factors": lambda ratings: fit_factors(ratings, UNBIASED_MF_CONFIG),
    "biased-factors": lambda ratings: fit_factors(ratings, BIASED_FACTORS),
}


def _similar_pairs(spark: SparkSession, args: Namespace) -> Metrics:
    """Write the pairs of businesses that were rated by nearly the same users."""
    banding = None if args.exact else Banding(args.bands, args.band_width)
    run = find_similar_pairs_in_csv(
        spark, args.ratings_csv, args.output, banding, args.threshold, args.separator
    )
    return {"n_pairs": run.n_pairs}


def _compare_pairs(spark: SparkSession, args: Namespace) -> Metrics:
    """Measure the precision and recall of a pair file against the true one."""
    return compare_pair_files(spark, args.found, args.truth).first().asDict()


def _predict(spark: SparkSession, args: Namespace) -> Metrics:
    """Predict test pairs: 1 by factors, 2 user-based, 3 item-based, 4 by similar businesses."""
    options = {1: {"policy": args.bounding}, 4: {"inclusive": args.inclusive}}.get(
        args.case, {}
    )
    run = predict.run_case_on_csv(
        spark,
        args.train_csv,
        args.test_csv,
        args.case,
        args.output,
        args.separator,
        **options,
    )
    return run.summary()


def _hybrid(spark: SparkSession, args: Namespace) -> Metrics:
    """Predict test pairs by biased factors, and by the catalogue for thinly rated businesses."""
    return predict.run_hybrid_on_files(
        spark, args.folder, args.test_csv, args.output, args.max_support, args.separator
    ).summary()


def _train(spark: SparkSession, args: Namespace) -> Metrics:
    """Train a model and save it as the next version in a folder."""
    model = _TRAINERS[args.kind](read_ratings_csv(spark, args.train_csv, ordered=False))
    return _get_model_size(model.save(args.model))


def _update_model(spark: SparkSession, args: Namespace) -> Metrics:
    """Train a saved model further on all ratings, old and new, and save the next version."""
    model = RatingModel.load(spark, args.model)
    ratings = read_ratings_csv(spark, args.ratings_csv)
    update = fold_in_users if args.new_users_only else continue_training
    return _get_model_size(update(model, ratings).save(args.model))


def _get_model_size(model: RatingModel) -> Metrics:
    return {"n_users": model.users.count(), "n_businesses": model.businesses.count()}


def _score(spark: SparkSession, args: Namespace) -> Metrics:
    """Predict test pairs from a saved model."""
    test = read_ratings_csv(spark, args.test_csv)
    return predict.score_with_saved_model(
        args.model, test, args.output, args.separator
    ).summary()


def _recommend(spark: SparkSession, args: Namespace) -> Metrics:
    """Write each user's best unrated businesses under a saved model."""
    model = RatingModel.load(spark, args.model)
    ratings = read_ratings_csv(spark, args.ratings_csv)
    lists = retrieval.recommend(model, ratings, args.k, args.min_support, args.exact)
    return {"n_rows": write_table(lists, args.output).count()}


def _load_ratings(spark: SparkSession, args: Namespace) -> Metrics:
    """Load rating CSVs into a Parquet table, and their bad lines into a quarantine."""
    ratings = loading.load_ratings(read_lines(spark, args.ratings_csv), args.output)
    return {"n_ratings": ratings.count()}


def _load_catalog(spark: SparkSession, args: Namespace) -> Metrics:
    """Load catalogue JSON into a Parquet table, and its bad lines into a quarantine."""
    catalog = loading.load_catalog(read_lines(spark, args.catalog_json), args.output)
    return {"n_businesses": catalog.count()}


def _merge_ratings(spark: SparkSession, args: Namespace) -> Metrics:
    """Merge rating CSVs into the stored table of current ratings."""
    merged = CurrentRatings(spark, args.table).merge(
        read_ratings_csv(spark, args.ratings_csv)
    )
    return dict(merged.groupBy("action").count().collect())


def _query(spark: SparkSession, args: Namespace) -> Metrics:
    """Run a ready-made query on a folder of Parquet tables, and write its result as Parquet."""
    result = get_all_queries()[args.name](spark, args.data_dir)
    return {"n_rows": write_table(result, args.output).count()}


def _stream(spark: SparkSession, args: Namespace) -> Metrics:
    """Start or resume a streaming query, which keeps its tables and progress in a folder."""
    result = getattr(streams, args.job)(spark, args.data_dir, args.output, args.every)
    return {"n_rows": result.count()}


def threshold(text: str) -> float:
    """Parse a similarity threshold."""
    return float(as_fraction(float(text)))


def build_parser() -> ArgumentParser:
    """Describe all commands and their arguments."""
    parser = ArgumentParser(prog="cofilter", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    stream_jobs = [name for name in get_all_queries() if hasattr(streams, name)]
    special = {
        "case": {"type": int, "choices": sorted(predict.PREDICTOR_CASES)},
        "name": {
            "choices": sorted(get_all_queries()),
            "metavar": "name",
            "help": "%(choices)s",
        },
        "job": {"choices": stream_jobs, "metavar": "job", "help": "%(choices)s"},
        "--separator": {
            "default": SEPARATOR,
            "help": "between the fields of the output",
        },
    }

    def command(
        run: Callable[[SparkSession, Namespace], Metrics], *names: str
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for argument in names:
            subparser.add_argument(argument, **special.get(argument, {}))
        return subparser

    pairs = command(_similar_pairs, "ratings_csv", "output", "--separator")
    pairs.add_argument("--exact", action="store_true", help="miss no pair")
    pairs.add_argument("--threshold", type=threshold, default=SIMILAR)
    pairs.add_argument("--bands", type=int, default=Banding.n_bands)
    pairs.add_argument("--band-width", type=int, default=Banding.band_width)

    command(_compare_pairs, "found", "truth")

    cases = command(_predict, "train_csv", "test_csv", "case", "output", "--separator")
    cases.add_argument(
        "--bounding", choices=BOUNDING_POLICIES, default="abs_cap", help="case 1"
    )
    cases.add_argument(
        "--inclusive", action="store_true", help="case 4: admit exactly 0.5"
    )

    hybrid = command(_hybrid, "folder", "test_csv", "output", "--separator")
    hybrid.add_argument("--max-support", type=int, default=THIN_SUPPORT)

    train = command(_train, "train_csv", "model")
    train.add_argument("--kind", choices=sorted(_TRAINERS), default="biased-factors")
    update = command(_update_model, "model", "ratings_csv")
    update.add_argument(
        "--new-users-only", action="store_true", help="change no existing value"
    )
    command(_score, "model", "test_csv", "output", "--separator")
    recommend = command(_recommend, "model", "ratings_csv", "output")
    recommend.add_argument(
        "-k", type=int, default=LIST_LENGTH, help="businesses per user"
    )
    recommend.add_argument("--min-support", type=int, default=THIN_SUPPORT + 1)
    recommend.add_argument(
        "--exact", action="store_true", help="miss no business, at any cost"
    )

    command(_load_ratings, "ratings_csv", "output")
    command(_load_catalog, "catalog_json", "output")
    command(_merge_ratings, "ratings_csv", "table")
    command(_query, "name", "data_dir", "output")
    stream = command(_stream, "job", "data_dir", "output")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and remove its scratch tables afterwards."""
    args = build_parser().parse_args(argv)
    set_default_jvm_environment()
    spark = session_builder().getOrCreate()
    try:
        with default_settings(spark, get_local_settings(spark)), scratch_scope(spark):
            print(json.dumps(args.run(spark, args)))
    except (AnalysisException, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"cofilter: {error}") from error
