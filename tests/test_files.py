"""End-to-end CLI tests that read and write real files."""

import json

import pytest

from cofilter.cli import main
from cofilter.plans.predict import run_case_on_csv
from cofilter.sources import outputs
from cofilter.sources.rating_files import read_ratings_csv
from cofilter.sources.text import read_lines
from tests.support import as_tuples, assert_same_rows, make_df
from tests.worked_example import TEST_ROWS, TRAIN_ROWS

HEADER = "user_id, business_id, stars"


@pytest.fixture
def folder(spark, tmp_path):
    train = [f"{user},{business},{stars}" for user, business, stars in TRAIN_ROWS]
    test = [f"{user}, {business}, {stars}" for user, business, stars in TEST_ROWS]
    listings = [json.dumps({"business_id": "b9", "stars": stars}) for stars in (1, 2.5)]
    (tmp_path / "train.csv").write_text(
        "\n".join([HEADER, *train[:5], HEADER, *train[5:], ""])
    )
    (tmp_path / "test.csv").write_text("\r\n".join(["user,business,rating", *test]))
    # The last line is deliberately truncated. All of these files contain synthetic test data.
    (tmp_path / "business.json").write_text(
        "\n".join([*listings, '{"business_id": "b9", "sta'])
    )
    return tmp_path


@pytest.fixture
def run(folder, capsys):
    """Return a CLI runner that expands `@` to the test folder and parses the JSON output."""

    def run_command(command):
        main(command.replace("@", f"{folder}/").split())
        return json.loads(capsys.readouterr().out)

    return run_command


def read_data_lines(output_dir, header):
    """Return the data lines of all part files in order, asserting that each has the header."""
    parts = [
        part.read_text().splitlines() for part in sorted(output_dir.glob("part-*"))
    ]
    assert {lines[0] for lines in parts} == {header}
    return [line for lines in parts for line in lines[1:]]


def read_predictions(output_dir):
    lines = read_data_lines(output_dir, "user_id, business_id, prediction")
    rows = [line.split(", ") for line in lines]
    assert [tuple(row[:2]) for row in rows] == [row[:2] for row in TEST_ROWS]
    return [float(row[2]) for row in rows]


def test_pair_file_is_sorted_and_overwritten_on_rerun(folder, run):
    header = "business_id_1, business_id_2, similarity"
    assert run("similar-pairs @train.csv @pairs") == {"n_pairs": 7}
    lines = read_data_lines(folder / "pairs", header)
    assert lines == sorted(lines) and lines[-1] == "b6, b7, 0.5"
    assert run("similar-pairs @train.csv @pairs --exact --threshold 0.6") == {
        "n_pairs": 1
    }
    assert read_data_lines(folder / "pairs", header) == ["b1, b2, 1.0"]


def test_compare_pairs_handles_different_separators(folder, run):
    header = "business_id_1, business_id_2, similarity"
    (folder / "found.csv").write_text(f"{header}\nb, a, 0.5\na, z, 0.5\n")
    (folder / "truth.csv").write_text(f"{header}\na,b,0.5\na,c,1.0\na,d,1.0\nc,d,1.0\n")
    metrics = run("compare-pairs @found.csv @truth.csv")
    assert metrics == {
        "n_found": 2,
        "n_true": 4,
        "n_both": 1,
        "precision": 0.5,
        "recall": 0.25,
    }


def test_prediction_file_preserves_test_row_order(folder, run):
    metrics = run("predict @train.csv @test.csv 2 @out")
    assert metrics == {"n_evaluated": 8, "rmse": pytest.approx(0.863107, abs=1e-6)}
    assert metrics == json.loads((folder / "out" / "_summary.json").read_text())
    assert read_predictions(folder / "out")[3:] == [3, 4, 4, 3.5, 3.5]


def test_factor_model_evaluation_excludes_fallback_rows(folder, run):
    assert run("predict @train.csv @test.csv 1 @out")["n_evaluated"] == 5
    assert read_predictions(folder / "out")[5:] == [3.8, 3.8, 3.8]


def test_hybrid_falls_back_to_catalog_for_unseen_businesses(folder, run):
    assert run("hybrid @ @test.csv @out")["n_evaluated"] == 8
    assert read_predictions(folder / "out")[5::2] == [2.5, 2.5]


def test_hybrid_rejects_multiple_training_files(folder, run):
    (folder / "old_train.csv").write_text(HEADER)
    with pytest.raises(SystemExit, match="found 2"):
        run("hybrid @ @test.csv @out")


def test_saved_model_scores_and_recommends(folder, run):
    assert run("train @train.csv @model --kind biases") == {
        "n_users": 7,
        "n_businesses": 7,
    }
    assert run("score @model @test.csv @out")["n_evaluated"] == 8
    assert read_predictions(folder / "out")[-1] == pytest.approx(55 / 16)
    assert run("recommend @model @train.csv @lists -k 2 --min-support 1") == {
        "n_rows": 14
    }


def test_update_model_adds_new_users(folder, run):
    (folder / "new.csv").write_text(f"{HEADER}\nu8,b1,4\nu9,b9,4\n")
    run("train @train.csv @model --kind biases")
    assert run("update-model @model @new.csv --new-users-only") == {
        "n_users": 8,
        "n_businesses": 7,
    }


def test_load_is_idempotent_and_merge_upserts(spark, folder, run):
    (folder / "export.csv").write_text(f"{HEADER}\nu1,b1,4\nu1,b2,five\n")
    assert run("load-ratings @export.csv @loaded") == {"n_ratings": 1}
    assert run("load-ratings @export.csv @loaded") == {"n_ratings": 1}
    (rejected,) = as_tuples(spark.read.parquet(str(folder / "loaded" / "quarantine")))
    assert rejected[0].endswith("export.csv") and rejected[1:] == (
        3,
        "u1,b2,five",
        "bad_stars",
    )
    assert run("merge-ratings @export.csv @current") == {"inserted": 1}
    assert run("merge-ratings @train.csv @current") == {"inserted": 15, "updated": 1}


def test_catalog_quarantine_records_line_number_and_raw_text(spark, folder, run):
    assert run("load-catalog @business.json @loaded") == {"n_businesses": 1}
    quarantine = spark.read.parquet(str(folder / "loaded" / "quarantine"))
    assert_same_rows(quarantine, [(3, '{"business_id": "b9", "sta', "invalid_json")])


def test_query_runs_by_name(run, small_dir):
    assert run(f"query ratings_quality_report {small_dir} @report") == {"n_rows": 2}


def test_stream_rerun_is_idempotent(run, small_dir):
    command = f"stream stream_ratings_ingest {small_dir} @clean"
    first_result = run(command)
    assert first_result["n_rows"] > 0 and run(command) == first_result


def test_unknown_case_raises_without_writing_output(spark, folder):
    with pytest.raises(ValueError, match="case must be"):
        run_case_on_csv(
            spark, f"{folder}/train.csv", f"{folder}/test.csv", 5, f"{folder}/out"
        )
    assert not (folder / "out").exists()


@pytest.mark.parametrize("output", ["@", "@train.csv", "@table"])
def test_refuses_to_overwrite_unrelated_files(spark, folder, run, output):
    spark.range(1).write.parquet(str(folder / "table"))
    with pytest.raises(SystemExit, match="is not an earlier output"):
        run(f"similar-pairs @train.csv {output}")
    assert (folder / "train.csv").is_file()


def test_read_lines_preserves_order_across_files_and_splits(spark, tmp_path):
    lines = [f"line {n} " + "x" * (n % 17) for n in range(600)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]))
    (tmp_path / "b.txt").write_text("\n".join(lines[100:]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_same_rows(
        read_lines(session, str(tmp_path)).select("seq", "line"), enumerate(lines, 1)
    )


def test_read_ratings_csv_keeps_unlabelled_and_incomplete_rows(spark, tmp_path):
    text = f"\ufeff{HEADER}\nu1,b1\n\n\ufeff{HEADER}\nuser_id,business_id\n,b2,9\n u2 ,b2,4.5\r\n"
    (tmp_path / "test.csv").write_text(text)
    df = read_ratings_csv(spark, str(tmp_path / "test.csv"))
    assert_same_rows(
        df, [(2, "u1", "b1", None), (6, None, "b2", None), (7, "u2", "b2", 4.5)]
    )


@pytest.mark.parametrize("separator", [", ", ","])
def test_pair_file_round_trips_ids_with_special_characters(spark, tmp_path, separator):
    rows = [
        (" a", "b ", 0.5),
        ('"a"', "b, c", 2 / 3),
        ("", "-é\n", 1.0),
        ("#a", "b\\", 0.75),
    ]
    outputs.write_pair_file(
        make_df(spark, rows, outputs.PAIR_FILE_SCHEMA), str(tmp_path), separator
    )
    assert_same_rows(outputs.read_pair_file(spark, str(tmp_path), separator), rows)
