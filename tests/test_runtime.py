"""Tests for scratch storage and Spark session utilities."""

import os
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from cofilter.runtime import scratch
from cofilter.runtime.session import (
    run_concurrently,
    set_default_jvm_environment,
    default_settings,
)


def make_stub_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf, registered=checkpoint_dirs)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert [scratch.shared_folder(session)] == session.registered == ["hdfs:///shared"]


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_stub_session("yarn", {}))


def test_scratch_scope_deletes_only_its_own_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(5))
        )
        assert scoped_df.count() == 5
    assert unscoped_df.count() == 3
    assert len(list(tmp_path.iterdir())) == 1


def test_default_settings_do_not_override_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)
    with default_settings(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "99",
        )
    assert spark.conf.get(unset_key, None) is None


def test_jvm_defaults_do_not_override_user_environment():
    with patch.dict(os.environ, {"SPARK_SUBMIT_OPTS": "-Xss2m"}, clear=True):
        set_default_jvm_environment()
        assert os.environ == {
            "SPARK_SUBMIT_OPTS": "-Xss2m",
            "SPARK_DRIVER_MEMORY": "4g",
        }


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
