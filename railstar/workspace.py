"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from railstar import files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="railstar-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new path on shared storage and read them back.

    This truncates the lineage, freezes nondeterministic values, and gives Spark accurate size
    statistics for deciding whether to broadcast the result in a join.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def intermediate_results(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function whose files are deleted when the context exits."""
    with files.staging_folder(spark, get_checkpoint_dir(spark)) as staging_dir:
        step_ids = itertools.count()
        yield lambda rows: materialize(rows, f"{staging_dir}/{next(step_ids)}")
