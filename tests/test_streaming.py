"""Tests for micro-batch replay when a stream fails between the write and the checkpoint commit."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from railstar import workspace
from railstar.schemas import LOAD_DATE, STOP_LIST
from railstar.sources.inline import create_local_dataframe
from railstar.streaming import schedules
from railstar.streaming.dimensions import upsert_dimension
from railstar.streaming.feed import feed_to_bronze
from railstar.tables.partitioned import PartitionedTable
from railstar.tables.snapshot import SnapshotTable
from tests.samples import (
    bronze_schedules,
    day,
    land_day,
    schedule,
    stop,
    table,
    write_file,
)
from tests.support import (
    assert_rows,
    list_data_files,
    get_physical_plan,
    collect_row_counts,
    settings,
    stopping_at,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends a DataFrame to a source directory and streams that directory."""

    def append_and_stream(df):
        df.write.mode("append").parquet(str(tmp_path / "inbox"))
        return spark.readStream.schema(df.schema).parquet(str(tmp_path / "inbox"))

    return append_and_stream


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


def crash_stream_after(target, method_name, start_query):
    with stopping_at(target, method_name, after=True), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        start_query().awaitTermination()


def test_ingests_feed_files_exactly_once_with_load_date_from_path(warehouse, zone):
    land_day(zone, day(5))
    crash_stream_after(
        PartitionedTable, "write_batch", lambda: feed_to_bronze(zone, warehouse)
    )
    land_day(zone, day(0))
    feed_to_bronze(zone, warehouse).awaitTermination()
    assert_rows(warehouse.schedule.rows().select(LOAD_DATE), [(day(0),), (day(5),)])
    assert_rows(warehouse.location.rows().select(LOAD_DATE), [(day(0),), (day(5),)] * 2)


def test_upsert_ignores_replayed_and_stale_records(spark, tmp_path, deliver, progress):
    dimension_table = SnapshotTable(spark, str(tmp_path / "members"))

    def upsert(*rows):
        stream_df = deliver(
            create_local_dataframe(spark, rows, "code string, name string, version int")
        )
        return upsert_dimension(
            stream_df, dimension_table, ["code"], ["version"], progress
        )

    crash_stream_after(
        SnapshotTable, "publish", lambda: upsert(("A", "Ash", 2), ("B", "Box", 1))
    )
    original_keys = collect_row_counts(dimension_table.read(), "code", "surrogate_key")
    upsert(("A", "Alder", 1), ("B", None, 2), (None, "Nameless", 9)).awaitTermination()
    assert_rows(
        dimension_table.read().drop("surrogate_key"), [("A", "Ash", 2), ("B", None, 2)]
    )
    assert (
        collect_row_counts(dimension_table.read(), "code", "surrogate_key")
        == original_keys
    )


def test_deduplicates_schedules_regardless_of_lateness(
    spark, tmp_path, deliver, progress
):
    distinct_table = PartitionedTable(
        spark, f"{tmp_path}/seen", schedules.DISTINCT_SCHEDULES_SCHEMA, [LOAD_DATE]
    )

    def append(*records):
        stream_df = deliver(bronze_schedules(spark, *records))
        return schedules.append_distinct_schedules(stream_df, distinct_table, progress)

    outbound = schedule("T", [stop("A"), stop("B")])
    inbound = schedule("T", [stop("B"), stop("A")])
    crash_stream_after(
        PartitionedTable,
        "append_once",
        lambda: append(outbound, outbound, schedule("T", [])),
    )
    append(
        outbound | {LOAD_DATE: day(900)}, inbound, schedule("T", None)
    ).awaitTermination()
    routes_df = distinct_table.rows().selectExpr(
        f"array_join({STOP_LIST}.tiploc_code, '')"
    )
    assert_rows(routes_df, [("AB",), ("BA",), ("",), (None,)])


@pytest.mark.parametrize(
    "step", [(SnapshotTable, "publish"), (PartitionedTable, "replace_partitions")]
)
def test_replayed_batch_is_counted_once(spark, tmp_path, deliver, progress, step):
    counts_table = PartitionedTable(
        spark, str(tmp_path / "counts"), schedules.LOAD_COUNTS_SCHEMA, ["load_date"]
    )
    dimension_rows = {
        "stored_dates": {"date": str(day(0))},
        "stored_locations": {"tiploc_code": "A", "description": "Alder"},
        "stored_statuses": {"code": "P"},
    }
    dimensions = [
        table(spark, name, [row | {"surrogate_key": "key"}])
        for name, row in dimension_rows.items()
    ]

    def count(*records):
        stream_df = deliver(bronze_schedules(spark, *records))
        return schedules.count_stops(stream_df, *dimensions, counts_table, progress)

    train = schedule("T", [stop("A", "0900")])
    crash_stream_after(*step, lambda: count(train, train, train | {LOAD_DATE: day(1)}))
    count(train).awaitTermination()
    assert_rows(
        counts_table.rows(),
        [(day(0), day(0), "Alder", 3), (day(1), day(0), "Alder", 1)],
    )


def test_late_record_is_counted_in_its_extraction_hour(
    spark, tmp_path, deliver, progress
):
    path = str(tmp_path / "volumes")
    volumes_table = PartitionedTable(
        spark, path, schedules.EXTRACTION_VOLUMES_SCHEMA, ["window_date"]
    )

    def monitor(*records):
        stream_df = deliver(bronze_schedules(spark, *records))
        return schedules.monitor_extractions(stream_df, volumes_table, progress)

    early_record = schedule(
        "T", [stop("A"), None], extracted_at=datetime(2025, 3, 3, 0, 59)
    )
    recent_record = early_record | {
        "extracted_at": datetime(2025, 4, 2, 23),
        LOAD_DATE: day(30),
    }
    late_record = early_record | {
        LOAD_DATE: day(30),
        "cif_stp_indicator": "C",
        "schedule_segment": None,
    }
    crash_stream_after(
        SnapshotTable, "publish", lambda: monitor(early_record, recent_record)
    )
    monitor(late_record).awaitTermination()
    assert_rows(
        volumes_table.read(),
        [(day(0), 0, "KA", 2, 1, 1, 2), (day(30), 23, "KA", 1, 0, 0, 2)],
    )

    # Add a corrupt file so that any batch that scans the table history fails.
    write_file(
        f"{volumes_table.path}/window_date={day(30)}/broken.parquet", "not Parquet"
    )
    history_files = list_data_files(f"{volumes_table.path}/window_date={day(30)}")
    original_conf = spark.conf.getAll
    query = monitor(late_record)
    assert spark.conf.getAll == original_conf
    query.awaitTermination()
    assert (
        history_files < list_data_files(volumes_table.path)
        and not query.lastProgress.stateOperators
    )
    assert_rows(volumes_table.read_days(day(0)), [(day(0), 0, "KA", 3, 2, 2, 2)])


def test_small_batch_does_not_shuffle_existing_schedules(
    spark, tmp_path, deliver, progress
):
    distinct_table = PartitionedTable(
        spark, f"{tmp_path}/seen", schedules.DISTINCT_SCHEDULES_SCHEMA, [LOAD_DATE]
    )
    plans = []
    original_materialize = workspace.materialize

    def append(*train_ids):
        stream_df = deliver(
            bronze_schedules(spark, *(schedule(str(n), []) for n in train_ids))
        )
        schedules.append_distinct_schedules(
            stream_df, distinct_table, progress
        ).awaitTermination()

    append(*range(3000))
    low_broadcast_threshold = {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    with settings(
        spark, low_broadcast_threshold
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            workspace,
            "materialize",
            lambda *args: plans.append(get_physical_plan(args[0]))
            or original_materialize(*args),
        )
        append(7, 3000)
    [history_scan] = [plan for plan in plans if distinct_table.path in plan]
    assert (
        "BroadcastHashJoin" in history_scan and "hashpartitioning" not in history_scan
    )
    assert distinct_table.rows().count() == 3001
