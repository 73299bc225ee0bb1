"""Partitioned Parquet tables that support appends and partition overwrites."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railstar import files
from railstar.functions.columns import quoted
from railstar.schemas import record, merge_schemas
from railstar.sources.inline import create_local_dataframe
from railstar.tables.catalog import Database
from railstar.tables.commits import Batch, CommitLog
from railstar.tables.writing import unsorted_writer

log = logging.getLogger(__name__)

PartitionValues = Mapping[str, str | list]


def build_partition_filter(values: PartitionValues | None) -> Column:
    """Build a predicate matching all given columns, using LIKE for strings and IN for lists.

    An empty mapping matches every row and an empty list matches none. Any other value type raises
    ``TypeError``, as ignoring it would silently read the whole table.
    """
    condition = F.lit(True)
    for name, filter_value in (values or {}).items():
        column = F.col(quoted(name))
        if isinstance(filter_value, str):
            condition &= column.cast("string").like(filter_value.replace("\\", "\\\\"))
        elif isinstance(filter_value, list):
            condition &= column.isin(filter_value)
        else:
            raise TypeError(
                f"the filter on {name} must be a pattern or a list, not {filter_value!r}"
            )
    return condition


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table. Each partition supports one writer at a time.

    Every write first rebalances rows by the partition columns, splitting large partitions and
    coalescing small ones to produce evenly sized files. Pass ``clustered`` to skip that shuffle
    when each task already holds rows for only a few partitions. Commits, staged data and backups
    are kept in sibling directories with the suffixes ``_batches``, ``_drafts`` and ``_replaced``.

    Attributes:
        schema: The declared schema, including partition columns. A write may add new columns,
            which are null in rows written without them.
        partition_by: The partition columns. If empty, the whole table is one partition.
        database: If set, every write updates an external table in this database, named after the
            table's directory.
    """

    spark: SparkSession
    path: str
    schema: StructType = field(default_factory=StructType)
    partition_by: Sequence[str] = ()
    database: Database | None = None

    def __post_init__(self) -> None:
        if self.schema.names and not set(self.partition_by) <= set(self.schema.names):
            raise ValueError(
                f"{self.name} can only be partitioned by some of {self.schema.names}"
            )

    @classmethod
    def attach(
        cls, spark: SparkSession, path: str, database: Database | None = None
    ) -> PartitionedTable | None:
        """Open and register an externally written table at ``path`` without modifying its files.

        The schema is merged from all Parquet footers, which are read on the executors, plus the
        discovered partition columns. Log a warning and return None if there are no data files.
        """
        try:
            schema = (
                spark.read.option("mergeSchema", True)
                .parquet(files.literal(path))
                .schema
            )
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            log.warning("no data in a table at %s", path)
            return None
        partition_dir = ""
        while subdirs := [
            name
            for name in files.names(spark, f"{path}/{partition_dir}")
            if "=" in name
        ]:
            partition_dir += f"{subdirs[0]}/"
        table = cls(
            spark,
            path,
            schema,
            list(files.parse_partition_values(partition_dir)),
            database,
        )
        table.register()
        return table

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def commits(self) -> CommitLog:
        return CommitLog(
            self.spark, self.path, len(self.partition_by), flat=bool(self.database)
        )

    def stored_schema(self) -> StructType:
        """Return the declared schema plus columns added by writes, without opening data files."""
        schema_dir = f"{self.path}/_columns"
        schema = self.schema
        for name in files.names(self.spark, schema_dir):
            schema_json = files.read_json(self.spark, f"{schema_dir}/{name}")
            schema = merge_schemas(schema, StructType.fromJson(schema_json))
        return schema

    def read(self, where: PartitionValues | None = None) -> DataFrame | None:
        """Read the matching partitions, or warn and return None if the table was never written."""
        condition = build_partition_filter(where)
        self.commits.finish_pending()
        if files.is_empty(self.spark, self.path):
            log.warning("no data in table %s at %s", self.name, self.path)
            return None
        return self._scan(*self._folders_to_list(where or {})).filter(condition)

    def rows(self, where: PartitionValues | None = None) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table was never written."""
        df = self.read(where)
        return self._scan() if df is None else df

    def days(self) -> list[date]:
        """Return the partition dates of a date-partitioned table in ascending order."""
        self.commits.finish_pending()
        return list(
            filter(None, map(_parse_partition_date, files.names(self.spark, self.path)))
        )

    def version(self, day: date) -> str:
        """Return a digest that changes whenever any writer modifies the date partition.

        Every write produces new file names, so this needs no clock or modification times.
        """
        file_names = files.list_relative_files(
            self.spark, f"{self.path}/{self._folder(day)}"
        )
        return hashlib.sha256("\n".join(file_names).encode()).hexdigest()[:32]

    def read_days(self, *days: date) -> DataFrame | None:
        """Read the given date partitions, or return None if none of them exist.

        Only the files in those partitions are listed, regardless of the table's size.
        """
        existing_days = sorted(set(days).intersection(self.days()))
        paths = [f"{self.path}/{self._folder(day)}" for day in existing_days]
        return self._scan(*paths) if paths else None

    def append(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Append ``df`` to the table."""
        self._note_columns(df)
        self._write_files(df, self.path, clustered, mode="append")
        self.register()

    def append_once(
        self, df: DataFrame, batch_name: str, *, clustered: bool = False
    ) -> list[date]:
        """Append ``df`` exactly once per ``batch_name`` and return the affected partition dates."""
        added_partitions = self.write_batch(df, batch_name, clustered=clustered).added
        return list(
            dict.fromkeys(filter(None, map(_parse_partition_date, added_partitions)))
        )

    def write_batch(
        self,
        df: DataFrame | None,
        name: str,
        *,
        replacing: Collection[date] = (),
        note: Mapping[str, Any] | None = None,
        clustered: bool = False,
    ) -> Batch:
        """Remove the dates in ``replacing``, append ``df`` if given, and store ``note`` as metadata.

        All changes form a single commit that is idempotent per ``name``. ``df`` may be derived from
        the partitions it replaces, which are kept as a backup.
        """
        batch = self.commits.batch(name)
        if batch is None:
            with self.draft() as staging_table:
                if df is not None:
                    self._write_draft(df, staging_table.path, clustered)
                replaced_dirs = list(map(self._folder, replacing))
                batch = self.commits.commit(
                    name, staging_table.path, retire=replaced_dirs, note=note
                )
        self.register()
        return batch

    def replace_partitions(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._note_columns(df)
        self._write_files(df, self.path, clustered)
        if not self.partition_by:
            # An unpartitioned overwrite replaces the whole directory, including schema metadata.
            self._note_columns(df)
        self.register()

    def empty_days(self, days: Collection[date]) -> None:
        """Drop the given date partitions, keeping their files as a backup."""
        self.write_batch(None, files.generate_sortable_name(), replacing=days)

    @contextmanager
    def draft(self) -> Iterator[PartitionedTable]:
        """Yield a temporary staging table for new partitions derived from the existing ones."""
        with files.staging_folder(self.spark, f"{self.path}_drafts") as staging_dir:
            yield PartitionedTable(
                self.spark, staging_dir, self.schema, self.partition_by
            )

    def exchange_days(
        self, staging_table: PartitionedTable, days: Collection[date]
    ) -> None:
        """Swap in the given date partitions from ``staging_table`` in one all-or-nothing commit."""
        partitions = list(map(self._folder, days))
        self.commits.commit(
            files.generate_sortable_name(),
            staging_table.path,
            retire=partitions,
            only=partitions,
        )
        self.register()

    def register(self) -> None:
        """Register or refresh the table in the catalog, if it has a database."""
        if self.database:
            files.make_folder(self.spark, self.path)
            self.database.register(
                self.name, self.path, self.stored_schema(), self.partition_by
            )

    def _folder(self, day: date) -> str:
        return f"{self.partition_by[0]}={day}"

    def _folders_to_list(self, where: PartitionValues) -> list[str]:
        """Return the top-level directories that can match. Spark would list all files before pruning."""
        column = next(iter(self.partition_by), None)
        if column not in where:
            return [self.path]
        dir_names = files.names(self.spark, self.path)
        values = [
            (name, files.parse_partition_values(name)[column]) for name in dir_names
        ]
        partitions_df = create_local_dataframe(
            self.spark, values, record("_folder", column)
        )
        data_type = self.stored_schema()[column].dataType
        typed_df = partitions_df.withColumn(
            column, F.col(quoted(column)).cast(data_type)
        )
        matching_df = typed_df.filter(
            build_partition_filter({column: where[column]})
        ).select("_folder")
        return [f"{self.path}/{name}" for [name] in matching_df.collect()]

    def _scan(self, *paths: str) -> DataFrame:
        schema = self.stored_schema()
        return (
            self._read_as(schema, paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )

    def _read_as(
        self, schema: StructType, paths: Sequence[str], condition: Column | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*map(files.literal, paths))
        df = df if condition is None else df.filter(condition)
        return df.selectExpr(*map(quoted, schema.names))

    def _write_draft(self, df: DataFrame, staging_dir: str, clustered: bool) -> None:
        self._note_columns(df)
        self._write_files(df, staging_dir, clustered, scope="static")

    def _note_columns(self, df: DataFrame) -> None:
        current_schema = self.stored_schema()
        if merge_schemas(current_schema, df.schema) != current_schema:
            schema_path = f"{self.path}/_columns/{files.generate_sortable_name()}.json"
            files.write_json(
                self.spark, schema_path, df.schema.toNullable().jsonValue()
            )

    def _write_files(
        self,
        df: DataFrame,
        path: str,
        clustered: bool,
        mode: str = "overwrite",
        scope: str = "dynamic",
    ) -> None:
        clustered_df = df if clustered else df.hint("rebalance", *self.partition_by)
        with unsorted_writer(clustered_df) as writer:
            writer.mode(mode).option("partitionOverwriteMode", scope)
            writer.partitionBy(*self.partition_by).parquet(path)


def _parse_partition_date(path: str) -> date | None:
    """Parse the leading partition date of a table-relative path, or return None if it is null."""
    value = next(iter(files.parse_partition_values(path).values()), None)
    return date.fromisoformat(value) if value else None
