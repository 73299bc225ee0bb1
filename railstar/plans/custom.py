"""Jobs for user-defined tables, run the same way as the built-in warehouse jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from railstar.plans.dimensions import Dimension
from railstar.plans.jobs import Job, Run
from railstar.tables.partitioned import PartitionedTable
from railstar.tables.snapshot import SnapshotTable


def table_job(
    table: PartitionedTable | SnapshotTable | Dimension,
    inputs: Mapping[str, Callable[[date], DataFrame | None]],
    transform: Callable[..., DataFrame],
    *,
    replace: bool = False,
    upstream: Sequence[Job] = (),
) -> Job:
    """Build a job that passes ``inputs`` to ``transform`` by keyword and writes the result.

    A ``PartitionedTable``, with or without partitions, is appended to once per run. With
    ``replace``, the partitions in the result are overwritten instead. A ``SnapshotTable`` is fully
    refreshed, and a ``Dimension`` is upserted on its natural key.
    """
    is_append = isinstance(table, PartitionedTable) and not replace

    def load(run: Run, **input_dfs: DataFrame) -> None:
        result_df = transform(**input_dfs)
        if is_append:
            table.write_batch(result_df, run.name)
        elif isinstance(table, PartitionedTable):
            table.replace_partitions(result_df)
        elif isinstance(table, SnapshotTable):
            table.publish(result_df, run.name)
        else:
            table.load(run, result_df)

    return Job(table.name, inputs, load, upstream, overwrites_other_days=not is_append)
