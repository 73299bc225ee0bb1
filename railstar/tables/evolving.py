"""Tables whose schema evolution also allows column types to change between writes."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railstar import files
from railstar.functions.evolution import common_type, conform_to_schema
from railstar.schemas import merge_schemas
from railstar.tables.partitioned import PartitionedTable

# Spark names output files part-<task>-<write ID>-<suffix>.
_WRITE_ID_PATTERN = r"part-\d+-([0-9a-f-]{36})"


@dataclass(frozen=True)
class EvolvingTable(PartitionedTable):
    """A table that stores each batch with its own types and widens them to common types on read.

    A type change therefore loses no values and rewrites no history. ``_layouts`` stores each schema
    version with the IDs of the writes that used it. Parquet readers can't convert types, so the
    table can't be read through a catalog after a type change. Only ``write_batch`` and
    ``append_once`` record their schema version; other writes must not change column types.
    """

    def stored_schema(self) -> StructType:
        """Return the declared schema merged with all written schemas, widened to common types."""
        return reduce(common_type, self._layouts().values(), super().stored_schema())

    def _layouts(self) -> dict[str, StructType]:
        """Return each schema version, keyed by the directory that lists its write IDs."""
        root = f"{self.path}/_layouts"
        paths = (f"{root}/{name}" for name in files.names(self.spark, root))
        return {
            path.removesuffix(".json"): StructType.fromJson(
                files.read_json(self.spark, path)
            )
            for path in paths
            if path.endswith(".json")
        }

    def _scan(self, *paths: str) -> DataFrame:
        """Union one scan of all files with the current types and one scan per outdated schema."""
        if not paths:
            return super()._scan()
        write_schemas = self._layouts()
        schema = reduce(common_type, write_schemas.values(), super().stored_schema())
        write_id = F.regexp_extract("_metadata.file_name", _WRITE_ID_PATTERN, 1)
        converted_dfs, outdated_ids = [], []
        for schema_dir, write_schema in write_schemas.items():
            if common_type(write_schema, schema) != merge_schemas(write_schema, schema):
                write_ids = files.names(self.spark, schema_dir)
                df = self._read_as(write_schema, paths, write_id.isin(write_ids))
                converted_dfs.append(conform_to_schema(df, schema))
                outdated_ids += write_ids
        current_df = self._read_as(
            schema, paths, ~write_id.isin(outdated_ids) if outdated_ids else None
        )
        return reduce(DataFrame.union, converted_dfs, current_df)

    def _write_draft(self, df: DataFrame, staging_dir: str, clustered: bool) -> None:
        """Stage the new files and record their schema before they can become visible."""
        self._write_files(df, staging_dir, clustered, scope="static")
        write_schema = df.schema.toNullable()
        schema_dir = next(
            (
                path
                for path, schema in self._layouts().items()
                if schema == write_schema
            ),
            None,
        )
        if schema_dir is None:
            schema_dir = f"{self.path}/_layouts/{files.generate_sortable_name()}"
            files.write_json(self.spark, f"{schema_dir}.json", write_schema.jsonValue())
        for name in files.names(self.spark, staging_dir, len(self.partition_by) + 1)[
            :1
        ]:
            files.touch(
                self.spark, f"{schema_dir}/{re.findall(_WRITE_ID_PATTERN, name)[-1]}"
            )
