"""Tests for intermediate result storage and concurrent execution of actions."""

from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from railstar.concurrency import run_concurrently
from railstar.workspace import intermediate_results, materialize, get_checkpoint_dir
from tests.support import Stop, collect_row_counts


def make_fake_cluster_session(conf):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_requires_configured_checkpoint_dir():
    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session({}))


def test_cleanup_removes_intermediate_files_and_preserves_materialized_result(spark):
    with intermediate_results(spark) as save:
        intermediate_df = save(spark.range(3).withColumn("key", F.expr("uuid()")))
        expected = collect_row_counts(intermediate_df)
        result_df = materialize(intermediate_df)
        paths = [
            Path(file.removeprefix("file:")) for file in intermediate_df.inputFiles()
        ]
        assert paths and all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)
    assert collect_row_counts(result_df) == expected


def test_actions_run_concurrently_and_all_finish_before_error_is_raised(spark):
    start_barrier = Barrier(2, timeout=30)
    completed = []

    def fail():
        start_barrier.wait()
        raise Stop

    with pytest.raises(Stop):
        run_concurrently(spark, fail, lambda: completed.append(start_barrier.wait()))
    assert completed
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
