"""External catalog tables over directories that the library writes."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from railstar import files
from railstar.functions.columns import quoted

_LAYOUT_PROPERTY = "railstar.layout"
_SCRATCH_PROPERTY = "railstar.scratch"


def to_sql_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(folder: str) -> str:
    assignments = [
        f"{quoted(column)} = {'NULL' if value is None else to_sql_literal(value)}"
        for column, value in files.parse_partition_values(folder).items()
    ]
    return f"PARTITION ({', '.join(assignments)})"


@dataclass(frozen=True)
class Database:
    """A catalog database, created at ``location`` on first use.

    With ``scratch``, registered tables are tagged as scratch and can only replace scratch tables.
    """

    spark: SparkSession
    name: str
    location: str
    scratch: bool = False

    def table_name(self, table: str) -> str:
        """Return the quoted, database-qualified name of ``table``."""
        return f"{quoted(self.name)}.{quoted(table)}"

    def create(self) -> None:
        """Create the database if it doesn't exist."""
        location = to_sql_literal(files.qualify_path(self.spark, self.location))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {location}"
        )

    def is_in_use(self) -> bool:
        """Return whether the database contains any persistent, non-scratch table."""
        if not self.spark.catalog.databaseExists(quoted(self.name)):
            return False
        tables = self.spark.sql(
            f"SHOW TABLE EXTENDED IN {quoted(self.name)} LIKE '*'"
        ).collect()
        persistent_tables = (table for table in tables if not table.isTemporary)
        return any(
            f"{_SCRATCH_PROPERTY}=True" not in table.information
            for table in persistent_tables
        )

    def register(
        self,
        table: str,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Register ``table`` as an external Parquet table over the current contents of ``path``.

        An unpartitioned table with an unchanged schema is repointed to the new path in a single
        catalog update. Other layout or location changes recreate the table without touching files.
        """
        name = self.table_name(table)
        location = files.qualify_path(self.spark, path)
        definition = f"({schema.toNullable().toDDL()}) USING parquet"
        if partition_by:
            definition += f" PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        layout_hash = hashlib.sha256(f"{definition}{self.scratch}".encode()).hexdigest()

        metadata = self._describe(name)
        if metadata and metadata["type"] != "EXTERNAL":
            raise ValueError(
                f"{name} exists and isn't external; replacing it would destroy it"
            )
        if self.scratch and _is_non_scratch_table(metadata):
            raise ValueError(
                f"{name} belongs to a warehouse in use; a scratch table can't take it"
            )
        location_changed = metadata is not None and metadata["location"] != location
        same_layout = (
            metadata
            and metadata.get("table_properties", {}).get(_LAYOUT_PROPERTY)
            == layout_hash
        )
        if not same_layout or (location_changed and partition_by):
            self.create()
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(
                f"CREATE TABLE {name} {definition} LOCATION {to_sql_literal(location)} "
                f"TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = '{layout_hash}', "
                f"'{_SCRATCH_PROPERTY}' = '{self.scratch}')"
            )
        elif location_changed:
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {to_sql_literal(location)}"
            )
        if partition_by:
            self._match_partitions(
                name, files.names(self.spark, path, depth=len(partition_by))
            )

    def _match_partitions(self, name: str, partition_dirs: Sequence[str]) -> None:
        """Sync catalog partitions to ``partition_dirs``, avoiding MSCK REPAIR's full file listing."""
        registered = {
            row.partition for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        if stale := sorted(registered - set(partition_dirs)):
            clauses = ", ".join(map(_partition_clause, stale))
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {clauses}")
        if missing := sorted(set(partition_dirs) - registered):
            clauses = " ".join(map(_partition_clause, missing))
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {clauses}")
        self.spark.catalog.refreshTable(name)

    def _describe(self, name: str) -> dict | None:
        if not self.spark.catalog.tableExists(name):
            return None
        [[metadata_json]] = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {name} AS JSON"
        ).collect()
        return json.loads(metadata_json)


def _is_non_scratch_table(metadata: dict | None) -> bool:
    return (
        bool(metadata)
        and metadata.get("table_properties", {}).get(_SCRATCH_PROPERTY) != "True"
    )
