"""Bronze layer: raw records from the landing zone, partitioned by load date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railstar.plans.jobs import Job, Outcome, Run
from railstar.schemas import LOAD_DATE, LINEAGE_SCHEMA
from railstar.sources.delimited import read_csv
from railstar.sources.discovery import discover_schema
from railstar.sources.feed import StagedFeed, parse_json_content, unpack
from railstar.sources.landing import LandingZone
from railstar.tables.commits import Batch
from railstar.tables.partitioned import PartitionedTable


def add_load_metadata(records: DataFrame, day: date) -> DataFrame:
    """Add the load date and a load timestamp that orders loads within the same day."""
    return records.withColumns(
        {"loaded_at": F.current_timestamp(), LOAD_DATE: F.lit(day)}
    )


@dataclass(frozen=True)
class FeedTable:
    """A bronze table for one record type that tracks which files it has ingested.

    Each load is a numbered batch within its day and records its source files in the same commit as
    its rows. The daily run and the stream both check this ledger, so each file is ingested exactly
    once, by whichever sees it first.

    Declared columns keep their types. ``discover_fields`` also loads all undeclared fields, and
    ``objects_only`` skips values that aren't JSON objects.
    """

    table: PartitionedTable
    record_type: str
    discover_fields: bool = True
    objects_only: bool = False

    def ledger(self, day: date) -> list[Batch]:
        """Return the batches committed for ``day``, oldest first."""
        batches = (
            self.table.commits.batch(f"{day}-{batch_number}")
            for batch_number in count()
        )
        return list(takewhile(bool, batches))

    def load(
        self,
        feed: StagedFeed,
        day: date,
        ledger: Sequence[Batch],
        *,
        replace: bool = False,
        latest_only: bool = False,
    ) -> Batch:
        """Write the records of ``feed`` to the day's partition as the next batch after ``ledger``.

        Appends by default, or overwrites the partition if ``replace`` is set. ``latest_only`` keeps
        only the records from each area's latest complete extraction.
        """
        records = feed.records(self.record_type)
        if records is not None and latest_only:
            records = records.filter(
                F.col("source_file").isin(feed.latest_extractions())
            )
        metadata = {"files": feed.paths, "latest_only": latest_only}
        batch = self.table.write_batch(
            None if records is None else add_load_metadata(self._typed(records), day),
            f"{day}-{len(ledger)}",
            replacing=[day] if replace and records is not None else [],
            note=metadata,
            clustered=True,
        )
        if batch.note != metadata:
            raise RuntimeError(
                f"another process has just loaded {self.table.name} for {day}"
            )
        return batch

    def _typed(self, records: DataFrame) -> DataFrame:
        metadata_cols = (*LINEAGE_SCHEMA.names, LOAD_DATE)
        schema = StructType(
            [field for field in self.table.schema if field.name not in metadata_cols]
        )
        if self.discover_fields:
            schema = discover_schema(records, schema, self.table.stored_schema())
        return parse_json_content(
            records.filter("is_object") if self.objects_only else records, schema
        )


def get_unloaded_paths(paths: Sequence[str], ledger: Sequence[Batch]) -> list[str]:
    """Return the ``paths`` that no batch in ``ledger`` has ingested."""
    return sorted(set(paths).difference(*(batch.note["files"] for batch in ledger)))


def feed_job(
    table: PartitionedTable,
    zone: LandingZone,
    record_type: str,
    *,
    replace: bool,
    latest_extraction_only: bool = False,
    skip_truncated: bool = False,
    discover_fields: bool = True,
) -> Job:
    """Build a job that incrementally loads one record type from the day's feed files.

    A rerun reloads all files, overwriting the day's partition if ``replace`` is set and appending
    otherwise. Each extraction is a full snapshot of the timetable, so two in one day duplicate
    every record unless ``latest_extraction_only`` is set. A truncated download fails the job
    unless ``skip_truncated`` defers it to a later run.
    """
    target = FeedTable(table, record_type, discover_fields)

    def get_pending_paths(day: date, ledger: Sequence[Batch]) -> list[str]:
        landed_paths = zone.feed_files(day)
        if not latest_extraction_only:
            return get_unloaded_paths(landed_paths, ledger)
        # Any new file can change which extraction is the latest.
        baseline_batches = [batch for batch in ledger[-1:] if batch.note["latest_only"]]
        return (
            landed_paths if get_unloaded_paths(landed_paths, baseline_batches) else []
        )

    def ingest_feed(run: Run, feed: StagedFeed, ledger: Sequence[Batch]) -> None:
        # A truncated file stays pending, so the readable files may be unchanged since the last load.
        metadata = {"files": feed.paths, "latest_only": True}
        already_loaded = (
            bool(ledger) and ledger[-1].note == metadata and not run.is_repeat
        )
        if feed.paths and not already_loaded:
            overwrite = latest_extraction_only or (
                replace and (run.is_repeat or not ledger)
            )
            target.load(
                feed,
                run.day,
                ledger,
                replace=overwrite,
                latest_only=latest_extraction_only,
            )

    def load(run: Run) -> Outcome:
        ledger = target.ledger(run.day)
        if paths := (
            zone.feed_files(run.day)
            if run.is_repeat
            else get_pending_paths(run.day, ledger)
        ):
            feed_context = unpack(zone, paths, skip_truncated=skip_truncated)
            with run.shared((zone, skip_truncated, *paths), feed_context) as feed:
                ingest_feed(run, feed, ledger)
        has_rows = any(batch.added for batch in target.ledger(run.day))
        return Outcome.LOADED if has_rows else Outcome.SKIPPED

    def get_revision(day: date) -> str:
        return str(
            sum(bool(batch.added or batch.retired) for batch in target.ledger(day))
        )

    def has_pending_files(day: date) -> bool:
        return bool(get_pending_paths(day, target.ledger(day)))

    return Job(
        table.name,
        {},
        load,
        overwrites_other_days=False,
        has_news=has_pending_files,
        revision=get_revision,
    )


def build_upload_job(table: PartitionedTable, zone: LandingZone, file_name: str) -> Job:
    """Build a job that appends the day's CSV upload, reading all columns as strings.

    Columns missing from the upload read as null, and new columns are added to the table schema.
    """

    def read_upload(day: date) -> DataFrame | None:
        df = read_csv(
            zone.spark, zone.upload_path(file_name, day), origin_below=zone.root
        )
        return None if df is None or df.isEmpty() else df

    def load(run: Run, records: DataFrame) -> None:
        table.append_once(add_load_metadata(records, run.day), run.name, clustered=True)

    return Job(table.name, {"records": read_upload}, load, overwrites_other_days=False)
