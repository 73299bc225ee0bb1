"""Jobs that query CSV user exports in place, load them into a table, or infer their schema."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from railstar.queries.common import create_scratch_warehouse
from railstar.sources.delimited import infer_types, read_csv
from railstar.sources.exports import read_export
from railstar.sources.inline import create_local_dataframe
from railstar.sources.landing import land_exports
from railstar.tables.delimited import DelimitedTable
from railstar.workspace import new_scratch_path

USER_SCHEMA = "id int, name string, birth_date date"
USER_HEADER = "ID,NAME,BIRTH_DATE"
TYPE_REPORT_SCHEMA = (
    "exported_on date, column_name string, inferred_type string, "
    "row_count bigint, non_null_count bigint"
)


def _create_users_table(spark: SparkSession) -> DelimitedTable:
    warehouse = create_scratch_warehouse(spark, own_database=True)
    return DelimitedTable(
        warehouse.database, "users", USER_SCHEMA, f"{warehouse.root}/users"
    )


def users_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an external table over all export files and query it with SQL."""
    users = _create_users_table(spark)
    land_exports(
        read_export(spark, data_dir, "user_lines"), users.path, folder_each=False
    )
    users.declare()
    return users.select_all()


def users_load_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into the users table in date order, overwriting it each time."""
    users = _create_users_table(spark)
    landing_dir = new_scratch_path(spark, "exports")
    users.declare()
    for day in land_exports(
        read_export(spark, data_dir, "user_lines"), landing_dir, folder_each=True
    ):
        users.load(f"{landing_dir}/{day}")
    return users.select_all()


def users_csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each export as CSV with a header, preview it, and report its inferred column types."""
    lines = read_export(spark, data_dir, "user_lines")
    landing_dir = new_scratch_path(spark, "exports")
    report_rows = []
    for day in land_exports(lines, landing_dir, folder_each=True, header=USER_HEADER):
        typed_df, profiles = infer_types(
            read_csv(spark, f"{landing_dir}/{day}", quoting=False)
        )
        typed_df.show(20)
        report_rows += [(day, *astuple(profile)) for profile in profiles]
    return create_local_dataframe(spark, report_rows, TYPE_REPORT_SCHEMA)
