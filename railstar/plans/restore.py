"""Restore the exported tables of an existing warehouse into a new one."""

from __future__ import annotations

from functools import partial

from railstar.concurrency import run_concurrently
from railstar.plans.dimensions import Dimension
from railstar.plans.warehouse import FACT_TABLE, Warehouse
from railstar.sources.exports import read_export
from railstar.tables.writing import is_clustered

STORED_DIMENSIONS = ("stored_dates", "stored_locations", "stored_statuses")

# Maps each export name to its target warehouse table.
RESTORABLE_TABLES = {
    "schedule_records": "schedule",
    "location_records": "location",
    "date_records": "date",
    "status_records": "train_status",
    "stored_locations": "dim_location",
    "stored_dates": "dim_date",
    "stored_statuses": "dim_train_status",
    "stored_stops": FACT_TABLE,
}


def restore(warehouse: Warehouse, data_dir: str, *export_names: str) -> None:
    """Write the named exports to their target tables, preserving load dates and surrogate keys."""
    tables = {table.name: table for table in warehouse.tables}

    def restore_table(export_name: str) -> None:
        table = tables[RESTORABLE_TABLES[export_name]]
        df = read_export(warehouse.spark, data_dir, export_name)
        if isinstance(table, Dimension):
            table.adopt(df)
        else:
            table.replace_partitions(df, clustered=is_clustered(df, table.partition_by))

    run_concurrently(
        warehouse.spark,
        *(partial(restore_table, export_name) for export_name in export_names),
    )
