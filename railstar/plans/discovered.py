"""Load a feed with no declared schema into one bronze table per discovered record type."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame

from railstar import files
from railstar.concurrency import run_concurrently
from railstar.functions.evolution import conform_to_schema
from railstar.plans.bronze import FeedTable, get_unloaded_paths
from railstar.plans.dimensions import build_dimension_job
from railstar.plans.jobs import Run
from railstar.plans.warehouse import Warehouse
from railstar.schemas import LOAD_DATE, LOCATION_TYPE, record, merge_schemas
from railstar.sources.feed import unpack
from railstar.sources.landing import LandingZone
from railstar.tables.evolving import EvolvingTable

MAX_RECORD_TYPES = 1000

_SUFFIX = ".records"


@dataclass(frozen=True)
class DiscoveredFeed:
    """A feed stored under ``bronze/feed``, with one table per top-level key that holds objects."""

    warehouse: Warehouse
    zone: LandingZone

    def table(self, record_type: str) -> EvolvingTable:
        """Return the table for a record type, percent-encoding the name to keep its path safe."""
        escaped = re.sub(
            rb"[^A-Za-z0-9]",
            lambda match: b"%%%02X" % match[0][0],
            record_type.encode(),
        )
        path = f"{self._root}/type-{escaped.decode()}{_SUFFIX}"
        return EvolvingTable(self.warehouse.spark, path, partition_by=[LOAD_DATE])

    def record_types(self) -> list[str]:
        """Return the record types that have a table."""
        names = files.names(self.warehouse.spark, self._root)
        return [
            unquote(n[len("type-") : -len(_SUFFIX)])
            for n in names
            if n.endswith(_SUFFIX)
        ]

    def load(self, day: date) -> None:
        """Sync the day's partitions with its feed files and upsert the location dimension.

        The files are read once for all record types. A table is left unchanged if the day has no
        records of its type or it has already ingested all the files.
        """
        with unpack(self.zone, self.zone.feed_files(day)) as feed:

            def load_type(record_type: str) -> None:
                target = FeedTable(
                    self.table(record_type), record_type, objects_only=True
                )
                if get_unloaded_paths(feed.paths, ledger := target.ledger(day)):
                    target.load(feed, day, ledger, replace=True)

            record_types = feed.object_types(MAX_RECORD_TYPES)
            run_concurrently(
                self.warehouse.spark,
                *(partial(load_type, name) for name in record_types),
            )
        if LOCATION_TYPE in record_types:
            location_table = self.table(LOCATION_TYPE)
            job = build_dimension_job(self.warehouse.dim_location, location_table)
            job.reading(records=self._with_key(location_table.read_days(day))).run(
                Run.of(day)
            )

    def _with_key(self, records: DataFrame) -> DataFrame:
        """Add any missing location key columns, since schema inference omits all-null fields."""
        return conform_to_schema(
            records,
            merge_schemas(records.schema, record(*self.warehouse.dim_location.keys)),
        )

    @property
    def _root(self) -> str:
        return f"{self.warehouse.root}/bronze/feed"
