"""Load feed files into bronze as they land."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railstar import files
from railstar.concurrency import run_concurrently
from railstar.plans.bronze import FeedTable, get_unloaded_paths
from railstar.plans.jobs import SharedInputs
from railstar.plans.warehouse import Warehouse
from railstar.schemas import LOCATION_TYPE, SCHEDULE_TYPE
from railstar.sources.feed import unpack
from railstar.sources.landing import LandingZone, day_of_path
from railstar.sources.listing import source_file
from railstar.streaming import batches

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Spark skips area directories starting with "_" or "." unless a glob matches them explicitly.
_AREA_GLOB = "[0-9]*/*/*/*/*/*"


def feed_to_bronze(
    zone: LandingZone,
    warehouse: Warehouse,
    *,
    interval: str | None = None,
    bytes_per_batch: int = 64 << 30,
    remember: str = "90d",
) -> StreamingQuery:
    """Append the schedules and locations of each new feed file to bronze, exactly once.

    The load date comes from the file's directory, regardless of when the file arrives. A backlog is
    processed ``bytes_per_batch`` at a time, and each file is unpacked once for both tables. Files
    already loaded by a daily run are skipped, as both jobs share the same ledger.

    Two kinds of file are left to the daily run: truncated downloads, and files whose modification
    time is more than ``remember`` behind the newest. The age limit bounds the stream's state.
    """
    spark = zone.spark
    targets = [
        FeedTable(warehouse.schedule, SCHEDULE_TYPE, warehouse.discover_fields),
        FeedTable(warehouse.location, LOCATION_TYPE, warehouse.discover_fields),
    ]

    def load_table(
        inputs: SharedInputs, target: FeedTable, day: date, day_paths: list[str]
    ) -> None:
        if unloaded_paths := get_unloaded_paths(
            day_paths, ledger := target.ledger(day)
        ):
            feed = inputs.open(
                tuple(unloaded_paths), unpack(zone, unloaded_paths, skip_truncated=True)
            )
            target.load(feed, day, ledger)

    def load_day(day: date, day_paths: list[str]) -> None:
        with SharedInputs() as inputs:
            run_concurrently(
                spark,
                *(
                    partial(load_table, inputs, target, day, day_paths)
                    for target in targets
                ),
            )

    def write_batch(batch_df: DataFrame, _: str) -> None:
        paths_by_day = defaultdict(list)
        for [path] in batch_df.collect():
            if (day := day_of_path(path)) is None:
                raise ValueError(f"the folders of the feed file {path} name no day")
            paths_by_day[day].append(path)
        run_concurrently(
            spark, *(partial(load_day, *item) for item in paths_by_day.items())
        )

    files.make_folder(spark, zone.root)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.load(
        f"{files.literal(zone.root)}/{_AREA_GLOB}",
        recursiveFileLookup=True,
        pathGlobFilter=zone.feed_file,
        maxBytesPerTrigger=bytes_per_batch,
        maxFileAge=remember,
    )
    paths_df = files_df.select(source_file(spark, zone.root))
    return batches.start(
        paths_df, write_batch, f"{warehouse.root}/streams/feed", interval=interval
    )
