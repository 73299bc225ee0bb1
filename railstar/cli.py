"""Command-line interface. An external scheduler should call ``run`` once a day."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from railstar.analytics.audits import audit_files
from railstar.plans.daily import DailyLoad
from railstar.plans.fact import deduplicate_partitions
from railstar.plans.housekeeping import maintain
from railstar.plans.jobs import Outcome
from railstar.plans.mart import rebuild_mart, refresh_stops_count
from railstar.plans.restore import RESTORABLE_TABLES, restore
from railstar.plans.warehouse import DATABASE, MART_TABLE, Warehouse
from railstar.reports import REPORTS
from railstar.session import build_session
from railstar.sources.exports import read_export
from railstar.sources.landing import LandingZone
from railstar.streaming.feed import feed_to_bronze

Command = Callable[[Warehouse, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("railstar").setLevel(logging.INFO)
    spark = build_session(hive=options.hive)
    warehouse = Warehouse(
        spark,
        options.warehouse,
        options.database,
        discover_fields=options.discover_fields,
    )
    options.command(warehouse, options)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="railstar", description="Load and query a rail timetable warehouse."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--database", default=DATABASE, help="the catalog database for the tables"
    )
    parser.add_argument(
        "--hive", action="store_true", help="use the configured Hive metastore"
    )
    parser.add_argument(
        "--declared-fields-only",
        dest="discover_fields",
        action="store_false",
        help="drop the feed fields that aren't declared instead of looking for them",
    )
    parser.set_defaults(command=_rebuild_mart)
    subparsers = parser.add_subparsers(title="commands")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    _add_run_arguments(add_command("run", _run_daily_load))

    backfill_parser = add_command("catch-up", _backfill)
    backfill_parser.add_argument(
        "first", type=date.fromisoformat, help="the first run date"
    )
    backfill_parser.add_argument(
        "last", type=date.fromisoformat, help="the last run date"
    )
    _add_load_arguments(backfill_parser)

    stream_parser = add_command("stream", _stream_to_bronze)
    stream_parser.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )
    _add_landing_argument(stream_parser)

    check_parser = add_command("check-feed", _check_feed)
    check_parser.add_argument(
        "date", type=date.fromisoformat, help="the day whose files to check"
    )
    _add_landing_argument(check_parser)

    prune_parser = add_command("tidy-bronze", _prune_and_compact_bronze)
    prune_parser.add_argument(
        "--keep-days", type=int, required=True, help="days before the latest load"
    )
    prune_parser.add_argument(
        "--file-megabytes", type=int, default=128, help="the size to merge files to"
    )

    add_command("mart", _rebuild_mart)
    add_command("refresh-mart", _refresh_mart)
    add_command("dedup-fact", _dedup_fact)
    add_command("status", _show_status)
    add_command("sql", _sql).add_argument("statement")

    reports = add_command("report", _run_report).add_subparsers(
        dest="name", metavar="NAME", required=True
    )
    for name, report in REPORTS.items():
        report_parser = reports.add_parser(
            name, help=report.summary, description=report.summary
        )
        report_parser.add_argument(
            "--output", help="a new folder to write all rows to, as Parquet"
        )

    land_parser = add_command("land", _replay_to_landing)
    land_parser.add_argument("exports", help="the folder of exported tables")
    _add_landing_argument(land_parser)

    restore_parser = add_command("restore", _restore_tables)
    restore_parser.add_argument("exports", help="the folder of exported tables")
    restore_parser.add_argument("tables", nargs="+", choices=RESTORABLE_TABLES)
    return parser


def _add_landing_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--landing", required=True, help="the folder where files land")


def _add_load_arguments(parser: argparse.ArgumentParser) -> None:
    _add_landing_argument(parser)
    flags = {
        "--flat-uploads": "CSV uploads aren't in dated folders",
        "--latest-extraction-only": "take a day's schedules from its last complete extraction",
        "--summarize-fact": "make the mart from a summary, reading only fact dates that changed",
    }
    for flag, help_text in flags.items():
        parser.add_argument(flag, action="store_true", help=help_text)


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "date",
        nargs="?",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="the run date, as yyyy-MM-dd; today in UTC by default",
    )
    _add_load_arguments(parser)
    parser.add_argument(
        "--table", action="append", help="a table to load; the mart by default"
    )
    parser.add_argument(
        "--no-upstream",
        dest="upstream",
        action="store_false",
        help="don't load the tables that the chosen ones depend on",
    )
    parser.add_argument(
        "--again", action="store_true", help="load even what the date has finished"
    )


def _build_daily_load(warehouse: Warehouse, options: argparse.Namespace) -> DailyLoad:
    zone = LandingZone(
        warehouse.spark, options.landing, dated_uploads=not options.flat_uploads
    )
    return DailyLoad(
        warehouse,
        zone,
        latest_extraction_only=options.latest_extraction_only,
        summarize_fact=options.summarize_fact,
    )


def _print_outcomes(run_date: date, outcomes: Mapping[str, Outcome]) -> None:
    for table, outcome in outcomes.items():
        print(f"{run_date} {table}: {outcome}")


def _rebuild_mart(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Rebuild the mart from the stored fact and dimensions. This is the default."""
    print(f"{MART_TABLE}: {rebuild_mart(warehouse)}")


def _run_daily_load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load one day, resume its interrupted run, or ingest its late-arriving files."""
    load = _build_daily_load(warehouse, options)
    tables = options.table or [MART_TABLE]
    outcomes = load.run(
        options.date, tables, upstream=options.upstream, again=options.again
    )
    _print_outcomes(options.date, outcomes)


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load a range of days in order, then rebuild the mart."""
    outcomes_by_date = _build_daily_load(warehouse, options).catch_up(
        options.first, options.last
    )
    for run_date, outcomes in outcomes_by_date.items():
        _print_outcomes(run_date, outcomes)


def _stream_to_bronze(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Append the feed files that are new since the last call to bronze."""
    zone = LandingZone(warehouse.spark, options.landing)
    feed_to_bronze(zone, warehouse, interval=options.every).awaitTermination()


def _check_feed(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Count the records and bad lines in a day's feed files; fail unless all are complete."""
    zone = LandingZone(warehouse.spark, options.landing)
    audit = audit_files(zone, zone.feed_files(options.date))
    audit.orderBy("complete", "path").show(truncate=False)
    if audit.isEmpty() or not audit.filter("NOT complete").isEmpty():
        raise SystemExit(f"the feed of {options.date} is missing or incomplete")


def _run_report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show the first rows of a report or audit, or write all of them."""
    df = REPORTS[options.name].run(warehouse)
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _refresh_mart(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Rewrite only the mart dates that a rebuild would change, for example after renames."""
    print(f"{refresh_stops_count(warehouse).count()} counts changed")


def _dedup_fact(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Remove duplicate rows from the fact table."""
    print(f"{len(deduplicate_partitions(warehouse.fact))} dates rewritten")


def _prune_and_compact_bronze(
    warehouse: Warehouse, options: argparse.Namespace
) -> None:
    """Expire old load dates from the bronze tables and compact the remaining small files."""
    for table in warehouse.bronze_tables:
        expired, compacted = maintain(
            table, options.keep_days, options.file_megabytes << 20
        )
        print(f"{table.name}: {len(expired)} dates expired, {len(compacted)} compacted")


def _show_status(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Show how many rows each table has."""
    warehouse.row_counts().show(truncate=False)


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show the first rows that a SQL statement returns."""
    warehouse.register()
    warehouse.spark.sql(options.statement).show(truncate=False)


def _replay_to_landing(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write archived feed and upload lines back into a landing zone."""
    spark = warehouse.spark
    zone = LandingZone(spark, options.landing)
    landed_dates = zone.land_feed(read_export(spark, options.exports, "feed_lines"))
    landed_dates += zone.land_uploads(
        read_export(spark, options.exports, "static_lines")
    )
    print("landed", *sorted(set(landed_dates)))


def _restore_tables(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Restore tables from their exports, preserving load dates and surrogate keys."""
    restore(warehouse, options.exports, *options.tables)
