"""Tests that streaming results are unaffected by micro-batch boundaries and crash recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cofilter.functions.ratings import BUSINESS
from cofilter.models.biases import fit_biases
from cofilter.models.neighborhood import save_index
from cofilter.operators.corating import CoRatingIndex
from cofilter.queries import streams_sql
from cofilter.queries.common_sql import CATALOG_CTES, FEED_CTE
from cofilter.sources.tables import read_train, stream_table
from cofilter.streaming import catalog, feed, serving
from tests.support import assert_same_rows, run_ahead, run_sql


def nothing(train, folder):
    return []


def training_ratings(train, folder):
    return [train]


def saved_biases(train, folder):
    fit_biases(train).save(folder)
    return [folder]


def saved_index(train, folder):
    save_index(CoRatingIndex.of(train, BUSINESS), folder)
    return [folder]


# Job name -> (job, input table, function that builds the arguments preceding the stream).
JOBS = {
    "stream_similar_pairs": (
        serving.track_similar_pairs,
        "rating_feed",
        training_ratings,
    ),
    "stream_score_requests": (serving.score_requests, "test_ratings", saved_index),
    "stream_ratings_ingest": (feed.ingest_ratings, "rating_feed", nothing),
    "stream_latest_ratings": (feed.track_latest_ratings, "rating_feed", nothing),
    "stream_business_stats": (
        feed.track_business_stats,
        "rating_feed",
        training_ratings,
    ),
    "stream_weekly_ratings": (feed.track_weekly_ratings, "rating_feed", nothing),
    "stream_error_monitor": (feed.monitor_errors, "rating_feed", saved_biases),
    "stream_fallback_exits": (
        feed.track_fallback_exits,
        "rating_feed",
        training_ratings,
    ),
    "stream_catalog_upsert": (catalog.track_catalog, "catalog_lines", nothing),
}

QUARANTINE_SQL = {
    "stream_ratings_ingest": (
        f"WITH {FEED_CTE} SELECT rating_id FROM rating_feed EXCEPT SELECT rating_id FROM feed"
    ),
    "stream_catalog_upsert": (
        f"WITH {CATALOG_CTES} SELECT seq FROM catalog_lines EXCEPT SELECT seq FROM listings"
    ),
}


def delete_last_commit(output_dir: Path):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
        for entry in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            entry.unlink(missing_ok=True)


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_with_crash_recovery(name):
        job, table_name, prepare_args = JOBS[name]
        input_dir = root / name / f"{table_name}.parquet"
        output_dir = root / name / "output"
        input_dir.mkdir(parents=True)
        job_args = prepare_args(
            read_train(spark, awkward_dir), str(root / name / "model")
        )
        source_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")

        def process_parts(*parts):
            for part in parts:
                pq.write_table(source_table[part::3], input_dir / f"{part}.parquet")
            stream_df = stream_table(
                spark, str(input_dir.parent), table_name, files_per_batch=1
            )
            return job(*job_args, stream_df, str(output_dir)).wait()

        process_parts(0, 1)
        delete_last_commit(output_dir)
        return process_parts(2).toArrow(), output_dir

    with run_ahead(
        request, "test_resumes_after_a_crash", run_with_crash_recovery
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_resumes_after_a_crash(spark, results, awkward_dir, name):
    actual, output_dir = results[name].result()
    assert_same_rows(actual, run_sql(awkward_dir, getattr(streams_sql, name.upper())))
    if name in QUARANTINE_SQL:
        expected = run_sql(awkward_dir, QUARANTINE_SQL[name])
        quarantine_df = spark.read.parquet(str(output_dir / "quarantine")).filter(
            "reason IS NOT NULL"
        )
        assert_same_rows(quarantine_df.select(expected.column_names), expected)


def test_dates_use_utc_regardless_of_session_time_zone(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    stream_df = stream_table(session, awkward_dir, "rating_feed")
    job = feed.track_weekly_ratings(stream_df, str(tmp_path), every="1 second")
    try:
        job.queries[0].processAllAvailable()
        assert_same_rows(
            job.read(), run_sql(awkward_dir, streams_sql.STREAM_WEEKLY_RATINGS)
        )
    finally:
        job.stop()
