"""Snapshot tables that are overwritten atomically, so readers never see a partial write."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railstar import files
from railstar.tables.catalog import Database

_SLOTS = ("even", "odd")
_MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. ``label`` identifies the load that produced it."""

    number: int
    label: str
    path: str
    schema: StructType


@dataclass(frozen=True)
class SnapshotTable:
    """A Parquet table whose versions alternate between two subdirectories.

    A new version overwrites the inactive directory and is committed once its manifest exists.
    It can therefore be derived from the current version, an interrupted write always leaves a
    complete version, and a version's files remain readable until the second publish after it.
    Only one writer at a time is supported.
    With ``partition_by``, each version has its own partitions, so no stale partitions remain.
    """

    spark: SparkSession
    path: str
    database: Database | None = None
    partition_by: Sequence[str] = ()

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        versions = filter(
            None, (self._version_in(f"{self.path}/{slot}") for slot in _SLOTS)
        )
        return max(versions, key=lambda version: version.number, default=None)

    def label(self) -> str | None:
        """Return the label of the current version."""
        version = self.current()
        return version and version.label

    def read(self) -> DataFrame | None:
        """Read the current version, or return None if nothing has been published."""
        version = self.current()
        return version and self.spark.read.schema(version.schema).parquet(version.path)

    def publish(self, df: DataFrame, label: str) -> None:
        """Replace the table's contents by committing ``df`` as a new version."""
        previous = self.recover()
        number = previous.number + 1 if previous else 0
        version = Version(number, label, f"{self.path}/{_SLOTS[number % 2]}", df.schema)
        output_df = (
            df.hint("rebalance", *self.partition_by) if self.partition_by else df
        )
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*self.partition_by).parquet(version.path)
        manifest = {
            "number": number,
            "label": label,
            "schema": version.schema.jsonValue(),
        }
        files.write_json(self.spark, f"{version.path}/{_MANIFEST}", manifest)
        self._register(version)

    def recover(self) -> Version | None:
        """Complete any interrupted catalog registration and return the current version."""
        version = self.current()
        if version and not files.exists(self.spark, f"{version.path}/_registered"):
            self._register(version)
        return version

    def register(self) -> None:
        """Point the catalog table at the current version."""
        if version := self.current():
            self._register(version)

    def _register(self, version: Version) -> None:
        if self.database:
            self.database.register(
                self.name, version.path, version.schema, self.partition_by
            )
            files.touch(self.spark, f"{version.path}/_registered")

    def _version_in(self, directory: str) -> Version | None:
        manifest = files.read_json(self.spark, f"{directory}/{_MANIFEST}")
        if manifest is None:
            return None
        schema = StructType.fromJson(manifest["schema"])
        return Version(manifest["number"], manifest["label"], directory, schema)
