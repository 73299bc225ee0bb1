"""Streaming dimension upserts that tolerate duplicate and out-of-order records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railstar.operators.latest import latest_per_key
from railstar.operators.scd import scd1_merge
from railstar.streaming import batches
from railstar.tables.snapshot import SnapshotTable


def upsert_dimension(
    stream_df: DataFrame,
    table: SnapshotTable,
    keys: Sequence[str],
    sequence_by: Sequence[str],
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream into ``table`` (SCD Type 1), publishing a snapshot after each micro-batch.

    The dimension stores each member's ``sequence_by`` columns and accepts only newer records, so no
    separate state is needed: stale or replayed records change neither values nor surrogate keys.
    Records with a null in any key column are dropped because they could never be updated.
    """

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        if table.recover() and table.label() == batch_name:
            return
        latest_df = latest_per_key(batch_df, keys, sequence_by)
        merged_df = scd1_merge(
            latest_df, table.read(), keys, evolve_schema=True, sequence_by=sequence_by
        )
        table.publish(merged_df, batch_name)

    return batches.start(
        stream_df.dropna(subset=list(keys)), write_batch, checkpoint, interval=interval
    )
