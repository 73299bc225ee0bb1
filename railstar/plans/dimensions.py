"""Silver layer: SCD Type 1 dimensions with stable surrogate keys, upserted daily from bronze."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstar.functions.evolution import common_type, conform_to_schema
from railstar.operators.latest import latest_per_key
from railstar.operators.scd import scd1_merge
from railstar.plans.jobs import Job, Run
from railstar.schemas import LOAD_DATE, LINEAGE_SCHEMA
from railstar.tables.partitioned import PartitionedTable
from railstar.tables.snapshot import SnapshotTable

# Bronze columns that hold lineage metadata rather than dimension attributes.
_LINEAGE_COLUMNS = (*LINEAGE_SCHEMA.names, "extracted_at")


@dataclass(frozen=True)
class Dimension:
    """A published dimension table and the copy used as the base for the next merge.

    Attributes:
        keys: The natural key columns. Null keys never match, so each load inserts such rows again.
        restamp: Update the load date of all rows on each load, not just the incoming ones.
        evolve_schema: Accept new bronze columns and wider types, and tolerate missing columns.
    """

    table: SnapshotTable
    keys: Sequence[str]
    restamp: bool = False
    evolve_schema: bool = False

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def copy(self) -> SnapshotTable:
        return replace(self.table, path=f"{self.table.path}_merge_copy", database=None)

    def read(self) -> DataFrame | None:
        """Return the published rows, or None before the first load."""
        return self.table.read()

    def rows(self) -> DataFrame:
        """Return the published rows, or raise ``LookupError`` before the first load."""
        df = self.read()
        if df is None:
            raise LookupError(f"{self.name} at {self.table.path} has never been loaded")
        return df

    def adopt(self, existing_df: DataFrame) -> None:
        """Initialize from an existing dimension, preserving its surrogate keys."""
        self.table.publish(existing_df, "adopted")
        self.save_copy()

    def load(
        self, run: Run, records: DataFrame, *, referenced: DataFrame | None = None
    ) -> None:
        """Upsert a day's bronze records, publish the result and save the merge copy."""
        self.publish(run, records, referenced=referenced)
        self.save_copy()

    def publish(
        self, run: Run, records: DataFrame, *, referenced: DataFrame | None = None
    ) -> None:
        """Upsert the latest record per key and publish the result (step one of a load).

        New surrogate keys are generated only in this write. A restarted run skips the write if its
        result is already published.

        ``referenced`` holds natural keys that facts are about to use. Unknown keys get a
        placeholder with null attributes, which a late-arriving record fills in under the same key.
        """
        self.save_copy()
        if self.table.label() == run.name:
            return
        order_cols = [
            name
            for name in (LOAD_DATE, *LINEAGE_SCHEMA.names)
            if name in records.columns
        ]
        candidates_df = records.withColumn("_listed", F.lit(True))
        target_df = self.copy.read()
        if referenced is not None:
            placeholders_df = self._unknown(referenced, target_df).withColumn(
                LOAD_DATE, F.lit(run.day)
            )
            candidates_df = candidates_df.unionByName(
                placeholders_df, allowMissingColumns=True
            )
        latest_df = latest_per_key(candidates_df, self.keys, ["_listed", *order_cols])
        source_df = latest_df.drop("_listed", *_LINEAGE_COLUMNS)
        if self.evolve_schema and target_df is not None:
            source_df, target_df = _widen_to_common_types(
                source_df, target_df
            ), _widen_to_common_types(target_df, source_df)
        merged_df = scd1_merge(
            source_df, target_df, self.keys, evolve_schema=self.evolve_schema
        )
        if self.restamp:
            merged_df = merged_df.withColumn(LOAD_DATE, F.lit(run.day))
        self.table.publish(merged_df, run.name)

    def save_copy(self) -> None:
        """Refresh the merge copy from the published rows if it is stale (step two of a load)."""
        published = self.table.recover()
        if published and self.copy.label() != (
            label := f"{published.number}:{published.label}"
        ):
            self.copy.publish(self.table.read(), label)

    def register(self) -> None:
        """Register the published table in the catalog."""
        self.table.register()

    def _unknown(
        self, referenced: DataFrame, existing_df: DataFrame | None
    ) -> DataFrame:
        keys_df = referenced.select(*self.keys).dropna().distinct()
        return (
            keys_df
            if existing_df is None
            else keys_df.join(existing_df, list(self.keys), "left_anti")
        )


def _widen_to_common_types(df: DataFrame, other_df: DataFrame) -> DataFrame:
    schema = common_type(df.schema, other_df.schema)[: len(df.schema)]
    return df if schema == df.schema else conform_to_schema(df, schema)


def get_merge_run(run: Run, bronze: PartitionedTable) -> Run:
    """Add the day's ``bronze`` version to the run name so late-arriving rows trigger a new merge."""
    return replace(run, name=f"{run.name}-{bronze.version(run.day)}")


def build_dimension_job(
    dimension: Dimension, bronze: PartitionedTable, *upstream: Job
) -> Job:
    """Build a job that upserts the run date's ``bronze`` partition into ``dimension``."""

    def load(run: Run, records: DataFrame) -> None:
        dimension.load(get_merge_run(run, bronze), records)

    return Job(dimension.name, {"records": bronze.read_days}, load, upstream)
