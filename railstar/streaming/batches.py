"""Write streams to warehouse tables in uniquely named micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railstar import files
from railstar.operators.calendar import distinct_days
from railstar.tables.partitioned import PartitionedTable
from railstar.tables.snapshot import SnapshotTable
from railstar.workspace import intermediate_results


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its name, resuming from ``checkpoint``.

    Batch names are stable across retries and unique across streams, so a ``write_batch`` that is
    idempotent per name gives exactly-once results. The query triggers every ``interval``; without
    one it processes the available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = files.read_json(stream_df.sparkSession, f"{checkpoint}/metadata")[
            "id"
        ]
        write_batch(batch_df, f"{stream_id}-{batch_id}")

    writer = stream_df.writeStream.foreachBatch(process_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def add_to_totals(
    table: PartitionedTable,
    increments_df: DataFrame,
    measures: Sequence[str],
    batch_name: str,
) -> None:
    """Add ``increments_df`` to the ``measures`` of a date-partitioned table, once per ``batch_name``.

    Only the affected date partitions are read and rewritten, so the cost doesn't grow with the
    history. The new totals are first saved to a snapshot next to the table; a replayed batch
    overwrites the partitions from that snapshot.
    """
    snapshot = SnapshotTable(table.spark, f"{table.path}_last_batch")
    if snapshot.label() != batch_name:
        with intermediate_results(table.spark) as materialize:
            df = materialize(increments_df)
            existing_df = table.read_days(*distinct_days(df, table.partition_by[0]))
            df = df if existing_df is None else existing_df.unionByName(df)
            grouped = df.groupBy(*(name for name in df.columns if name not in measures))
            snapshot.publish(
                grouped.agg(*(F.sum(name).alias(name) for name in measures)), batch_name
            )
    table.replace_partitions(snapshot.read(), clustered=True)
