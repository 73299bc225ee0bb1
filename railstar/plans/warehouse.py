"""Definitions and storage layout of the timetable warehouse's nine tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railstar import schemas
from railstar.plans.dimensions import Dimension
from railstar.plans.jobs import RunLog
from railstar.tables.catalog import Database
from railstar.tables.evolving import EvolvingTable
from railstar.tables.partitioned import PartitionedTable
from railstar.tables.snapshot import SnapshotTable

DATABASE = "data_warehouse"
FACT_TABLE = "fact_scheduled_stops"
MART_TABLE = "stops_count_per_location_per_date"


class Warehouse:
    """Bronze, silver and gold tables under ``root``; silver and gold are registered in the catalog.

    Instances are stateless, so any process can open the same warehouse.
    ``discover_fields`` enables schema evolution, propagating undeclared feed fields to bronze and
    the dimensions; disabling it saves a pass over each day's records. A ``scratch`` warehouse
    never replaces a catalog entry that belongs to a non-scratch warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = DATABASE,
        *,
        discover_fields: bool = True,
        scratch: bool = False,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = Database(spark, database, f"{self.root}/catalog", scratch)
        self.run_log = RunLog(spark, f"{self.root}/runs")
        self.discover_fields = discover_fields

        def make_bronze_table(name: str, schema: StructType) -> PartitionedTable:
            path = f"{self.root}/bronze/{name}"
            return EvolvingTable(spark, path, schema, [schemas.LOAD_DATE])

        def make_dimension(
            name: str, natural_key: str, update_load_date: bool = False
        ) -> Dimension:
            table = SnapshotTable(spark, f"{self.root}/silver/{name}", self.database)
            return Dimension(
                table, [natural_key], update_load_date, evolve_schema=discover_fields
            )

        self.schedule = make_bronze_table("schedule", schemas.BRONZE_SCHEDULE_SCHEMA)
        self.location = make_bronze_table("location", schemas.BRONZE_LOCATION_SCHEMA)
        self.date = make_bronze_table("date", schemas.BRONZE_DATE_SCHEMA)
        self.train_status = make_bronze_table(
            "train_status", schemas.BRONZE_TRAIN_STATUS_SCHEMA
        )

        self.dim_location = make_dimension(
            "dim_location", "tiploc_code", update_load_date=True
        )
        self.dim_date = make_dimension("dim_date", "date")
        self.dim_train_status = make_dimension("dim_train_status", "code")

        self.fact = self.dated_table(f"silver/{FACT_TABLE}", schemas.FACT_SCHEMA)
        self.mart = self.dated_table(f"gold/{MART_TABLE}", schemas.DAILY_COUNTS_SCHEMA)

    def reopened(self) -> Warehouse:
        """The same warehouse as another process would see it."""
        options = {
            "discover_fields": self.discover_fields,
            "scratch": self.database.scratch,
        }
        return Warehouse(self.spark, self.root, self.database.name, **options)

    def dated_table(self, relative_path: str, schema: StructType) -> PartitionedTable:
        """Return a catalog table under the warehouse root, partitioned by ``schedule_date``."""
        path = f"{self.root}/{relative_path}"
        return PartitionedTable(
            self.spark, path, schema, ["schedule_date"], self.database
        )

    @property
    def bronze_tables(self) -> tuple[PartitionedTable, ...]:
        return self.schedule, self.location, self.date, self.train_status

    @property
    def dimensions(self) -> tuple[Dimension, ...]:
        return self.dim_location, self.dim_date, self.dim_train_status

    @property
    def tables(self) -> tuple[PartitionedTable | Dimension, ...]:
        return *self.bronze_tables, *self.dimensions, self.fact, self.mart

    def register(self) -> None:
        """Register existing silver and gold tables in a catalog that doesn't contain them yet."""
        for table in (*self.dimensions, self.fact, self.mart):
            table.register()

    def row_counts(self) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each table, with 0 for unwritten tables."""

        def count_rows(table: PartitionedTable | Dimension) -> DataFrame:
            stored_df = table.read()
            df = self.spark.range(0) if stored_df is None else stored_df
            return df.agg(F.lit(table.name), F.count("*")).toDF(
                "table_name", "row_count"
            )

        return reduce(DataFrame.union, map(count_rows, self.tables))
