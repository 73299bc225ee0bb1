"""Tests for table write semantics, partition pruning and recovery from interrupted writes."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from railstar import files
from railstar.plans.custom import table_job
from railstar.plans.dimensions import Dimension
from railstar.plans.fact import deduplicate_partitions
from railstar.plans.housekeeping import maintain, get_partition_sizes
from railstar.plans.jobs import Outcome, Run
from railstar.queries import common
from railstar.schemas import record
from railstar.sources.inline import create_local_dataframe
from railstar.tables.catalog import Database
from railstar.tables.delimited import DelimitedTable
from railstar.tables.evolving import EvolvingTable
from railstar.tables.partitioned import PartitionedTable
from railstar.tables.snapshot import SnapshotTable
from tests.samples import day, write_file
from tests.support import (
    Stop,
    assert_rows,
    list_data_files,
    collect_row_counts,
    stopping_at,
)

SCHEMA = record("name", day=DateType())
ROWS = [("a", day(0)), ("b", day(1)), ("c", day(10))]


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, warehouse):
    return PartitionedTable(
        spark, str(tmp_path / "events"), SCHEMA, ["day"], warehouse.database
    )


@pytest.fixture
def snapshot(spark, tmp_path, warehouse):
    return SnapshotTable(spark, str(tmp_path / "members"), warehouse.database)


def read_from_catalog(table):
    return table.spark.table(table.database.table_name(table.name))


def assert_table_rows(table, expected):
    assert_rows(table.read(), expected)
    assert_rows(read_from_catalog(table), expected)


def with_task_failure(df):
    """Return the DataFrame with a task failure injected on rows whose name is "c"."""
    failing_col = F.when(F.col("name") == "c", F.raise_error("lost")).otherwise(
        F.col("name")
    )
    return df.repartition(3).withColumn("name", failing_col)


def test_reading_missing_table_returns_no_data_and_warns(table, caplog):
    assert table.read() is None and table.read_days(day(0)) is None
    assert "no data in table events" in caplog.text
    assert table.rows().isEmpty() and table.rows().schema == SCHEMA


def test_append_preserves_existing_rows(table, rows):
    table.append(rows(*ROWS))
    table.append(rows(ROWS[0]))
    assert_table_rows(table, [*ROWS, ROWS[0]])


def test_replace_partitions_overwrites_only_partitions_in_input(table, rows):
    table.replace_partitions(rows(*ROWS))
    unchanged_files = list_data_files(f"{table.path}/day={day(0)}")
    table.replace_partitions(rows(("new", day(1)), ("newer", day(2))))
    table.replace_partitions(rows())
    assert_table_rows(table, [ROWS[0], ("new", day(1)), ("newer", day(2)), ROWS[2]])
    assert unchanged_files <= list_data_files(table.path)


def test_failed_partition_overwrite_leaves_table_unchanged(table, rows):
    table.append(rows(*ROWS))
    with pytest.raises(PySparkException, match="lost"):
        table.replace_partitions(
            with_task_failure(rows(("new", day(0)), ROWS[2])), clustered=True
        )
    assert_table_rows(table, ROWS)


def test_read_filters_partitions_by_pattern_or_list(table, rows):
    table.append(rows(*ROWS))
    for filters, names in [
        (None, "abc"),
        ({}, "abc"),
        ({"day": "2025-03-0%"}, "ab"),
        ({"day": "2025-03-_3"}, "ac"),
        ({"day": "2025-03-04"}, "b"),
        ({"day": "2025-03"}, ""),
        ({"day": ["2025-03-03", "2025-03-13", "2030-01-01"]}, "ac"),
        ({"day": [day(1)]}, "b"),
        ({"day": []}, ""),
        ({"day": "2025-03-0%", "name": ["b", "c"]}, "b"),
    ]:
        assert sorted(row.name for row in table.read(filters).collect()) == list(
            names
        ), filters
    with pytest.raises(TypeError, match="pattern or a list"):
        table.read({"day": 20250303})


def test_read_prunes_unmatched_partitions(table, rows):
    table.append(rows(*ROWS))
    # This deliberately corrupt file fails any read that opens it.
    write_file(f"{table.path}/day={day(10)}/broken.parquet", "not Parquet")
    assert_rows(table.read({"day": "2025-03-0_"}), ROWS[:2])
    assert_rows(table.read({"day": [day(1)]}), ROWS[1:2])
    assert_rows(table.read_days(day(0), day(5)), ROWS[:1])
    assert len(table.read({"day": "%04"}).inputFiles()) == 1


def test_partition_values_support_special_characters_and_nulls(spark, table):
    schema = record("note", SCHEMA)
    name_partitioned = replace(table, schema=schema, partition_by=["name", "day"])
    edge_cases = [
        ("x", name, day(0))
        for name in ("it's", "a/b=c", "50% {x}*", " a", "null", None)
    ]
    edge_cases.append(("x", "undated", None))
    for _ in range(2):
        name_partitioned.replace_partitions(
            create_local_dataframe(spark, edge_cases, schema)
        )
    assert_table_rows(name_partitioned, edge_cases)
    assert_rows(name_partitioned.read({"name": "%{_}%"}), edge_cases[2:3])
    assert_rows(
        name_partitioned.read({"name": ["a/b=c", "a"], "day": "2025%"}), edge_cases[1:2]
    )


def test_append_merges_new_columns_into_schema(table, rows):
    table.append(rows(ROWS[0]))
    table.append(rows(ROWS[1]).withColumn("zone", F.lit(4)))
    table.append(rows(ROWS[2]).drop("name").withColumn("zone", F.lit(5)))
    for stored_df in (table.read(), read_from_catalog(table)):
        assert_rows(
            stored_df.select("name", "zone"), [("a", None), ("b", 4), (None, 5)]
        )


@pytest.mark.parametrize(
    ("step", "call"), [("write_json", 1), *(("move", n) for n in (2, 4, 6))]
)
def test_append_once_is_idempotent_after_interruption(table, rows, step, call):
    with stopping_at(files, step, call), pytest.raises(Stop):
        table.append_once(rows(*ROWS), "first")
    for _ in range(2):
        assert table.append_once(rows(*ROWS), "first") == [day(0), day(1), day(10)]
    table.append_once(rows(ROWS[0]), "second")
    assert_table_rows(table, [*ROWS, ROWS[0]])


def test_deduplication_rewrites_only_partitions_with_duplicates(table, rows):
    distinct_rows = [*ROWS, (None, day(1)), ("", day(1)), ("B", day(1))]
    table.append(rows(*distinct_rows, *distinct_rows[1:4]))
    unchanged_files = list_data_files(f"{table.path}/day={day(0)}")
    assert deduplicate_partitions(table) == [day(1), day(10)]
    deduplicated_files = list_data_files(table.path)
    assert deduplicate_partitions(table) == []
    assert unchanged_files <= deduplicated_files == list_data_files(table.path)
    assert_table_rows(table, distinct_rows)


@pytest.mark.parametrize("renames", range(1, 7))
def test_interrupted_deduplication_loses_no_rows(table, rows, renames):
    table.append(rows(*ROWS, *ROWS[:2]))
    with stopping_at(files, "move", renames + 1), pytest.raises(Stop):
        deduplicate_partitions(table)
    assert set(collect_row_counts(table.read())) == set(ROWS)
    deduplicate_partitions(table)
    assert_table_rows(table, ROWS)


def test_snapshot_can_be_derived_from_previous_snapshot(snapshot, rows):
    assert snapshot.read() is None
    snapshot.publish(rows(ROWS[0]), "first")
    for row in ROWS[1:]:
        snapshot.publish(snapshot.read().union(rows(row)), row[0])
        assert collect_row_counts(read_from_catalog(snapshot)) == collect_row_counts(
            snapshot.read()
        )
    assert_table_rows(snapshot, ROWS)
    snapshot.publish(snapshot.read().select("name"), "narrower")
    assert_table_rows(snapshot, [("a",), ("b",), ("c",)])


def test_uncommitted_snapshot_is_not_visible_to_readers(snapshot, rows):
    for label in ("first", "second"):
        snapshot.publish(rows((label, None)), label)
    with pytest.raises(PySparkException, match="lost"):
        snapshot.publish(with_task_failure(rows(*ROWS)), "failed")
    with stopping_at(files, "write_json"), pytest.raises(Stop):
        snapshot.publish(rows(*ROWS), "stopped")
    assert snapshot.label() == "second"
    assert_table_rows(snapshot, [("second", None)])


def test_snapshot_recovers_from_interrupted_catalog_registration(snapshot, rows):
    snapshot.publish(rows(ROWS[0]), "first")
    with stopping_at(Database, "register"), pytest.raises(Stop):
        snapshot.publish(rows(*ROWS), "second")
    assert_rows(read_from_catalog(snapshot), ROWS[:1])
    snapshot.recover()
    assert_table_rows(snapshot, ROWS)


def test_catalog_tables_are_external_and_relocatable(spark, table, rows, tmp_path):
    table.append(rows(*ROWS))
    relocated_table = replace(table, path=str(tmp_path / "it's elsewhere" / table.name))
    relocated_table.append(rows(ROWS[0]))
    table_name = table.database.table_name(table.name)
    assert spark.catalog.getTable(table_name).tableType == "EXTERNAL"
    assert [c.name for c in spark.catalog.listColumns(table_name) if c.isPartition] == [
        "day"
    ]
    assert_table_rows(relocated_table, ROWS[:1])
    assert_rows(table.read(), ROWS)


def test_append_does_not_replace_managed_table_with_same_name(table, rows):
    table.database.create()
    rows(ROWS[0]).write.saveAsTable(table.database.table_name(table.name))
    with pytest.raises(ValueError, match="isn't external"):
        table.append(rows(*ROWS))
    assert_rows(read_from_catalog(table), ROWS[:1])


def test_delimited_table_reads_files_in_place_until_overwritten(warehouse, tmp_path):
    path = str(tmp_path / "users")
    schema = "id int, name string, born date"
    users = DelimitedTable(warehouse.database, "users", schema, path)
    write_file(
        f"{path}/first.txt", "1, Ann ,1990-01-31,more", 'x,"Bo,1990-1-5', " ", "3"
    )
    users.declare()
    users.declare()
    initial_rows = [
        (1, " Ann ", date(1990, 1, 31)),
        (None, '"Bo', None),
        (3, None, None),
    ]
    assert_rows(users.select_all(), initial_rows)
    assert [file.name for file in Path(path).iterdir()] == ["first.txt"]

    write_file(tmp_path / "second.txt", '4, "Cy\\ ,2025-03-03', ",,")
    loaded_rows = [(4, ' "Cy\\ ', day(0)), (None, None, None)]
    users.load(str(tmp_path / "second.txt"))
    assert_rows(users.select_all(), loaded_rows)
    users.load(str(tmp_path / "second.txt"), overwrite=False)
    assert_rows(users.select_all(), loaded_rows * 2)


def test_delimited_fields_are_parsed_strictly_in_place_and_after_load(
    warehouse, tmp_path
):
    lines = ["١٢,n\0ul,0000-01-01", "+1,,-0001-01-01", "-2,Bo,+12345-01-01", "\t"]
    lines.append(" 3,Cy,0001-01-01")
    expected = [
        (None, "n\0ul", None),
        (1, None, None),
        (-2, "Bo", None),
        (None, None, None),
    ]
    expected.append((None, "Cy", date.min))
    schema = "id int, name string, born date"
    users = DelimitedTable(warehouse.database, "users", schema, str(tmp_path / "users"))
    for path in ("users/export.txt", "export.txt"):
        write_file(tmp_path / path, *lines)
    users.declare()
    assert_rows(users.select_all(), expected)
    users.load(str(tmp_path / "export.txt"))
    assert_rows(users.select_all(), expected)


def test_append_and_exchange_filesystem_calls_do_not_grow_with_file_count(
    spark, tmp_path, rows
):
    def count_filesystem_calls(num_partitions):
        table = PartitionedTable(
            spark, f"{tmp_path}/of{num_partitions}", SCHEMA, ["day"]
        )
        table.append(rows(*ROWS))
        batch_df = rows(*((str(n), day(n % 2)) for n in range(200))).repartition(
            num_partitions
        )
        accessed_paths, locate = [], files._locate
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                files, "_locate", lambda *a: accessed_paths.append(a[1]) or locate(*a)
            )
            table.append_once(batch_df, "batch", clustered=True)
            with table.draft() as staging_table:
                staging_table.append(batch_df, clustered=True)
                table.exchange_days(staging_table, [day(1)])
        expected_counts = [(day(0), 101), (day(1), 100), (day(10), 1)]
        assert_rows(table.rows().groupBy("day").count(), expected_counts)
        assert not [
            path for path in accessed_paths if path.startswith(f"{table.path}/[")
        ]
        assert not [path for path in accessed_paths if str(day(10)) in path]
        return len(accessed_paths)

    assert count_filesystem_calls(1) == count_filesystem_calls(12)


def test_empty_days_drops_partitions_from_table_and_catalog(table, rows):
    table.append(rows(*ROWS))
    table.empty_days([day(1), day(5)])
    assert table.days() == [day(0), day(10)]
    assert_table_rows(table, [ROWS[0], ROWS[2]])
    assert len(list_data_files(f"{table.path}_replaced")) == 1


def test_column_type_widens_without_rewriting_files(spark, tmp_path):
    table = EvolvingTable(spark, f"{tmp_path}/evolving", partition_by=["day"])

    def append_and_read(dtype, value):
        schema = f"part struct<sizes: array<{dtype}>>, day date"
        table.append_once(
            create_local_dataframe(spark, [({"sizes": [value]}, day(0))], schema), dtype
        )
        return table.rows().selectExpr("part.sizes[0]")

    assert_rows(append_and_read("long", 2**60 + 1), [(2**60 + 1,)])
    initial_files = list_data_files(table.path)
    assert_rows(append_and_read("double", 5.0), [(2.0**60,), (5.0,)])
    assert_rows(
        append_and_read("string", "tall"), [(str(2**60 + 1),), ("5",), ("tall",)]
    )
    assert initial_files < list_data_files(table.path)


def test_job_appends_once_per_run_to_unpartitioned_table_without_schema(
    spark, tmp_path, rows
):
    table = PartitionedTable(spark, f"{tmp_path}/log")
    inputs = {
        "events": lambda run_date: rows(("a", run_date)) if run_date == day(0) else None
    }
    job = table_job(table, inputs, lambda events: events.select("name"))
    runs = [Run.of(day(0)), Run.of(day(0)), Run.again(day(0)), Run.of(day(1))]
    assert [job.run(run) for run in runs] == [Outcome.LOADED] * 3 + [Outcome.SKIPPED]
    assert_rows(table.read(), [("a",), ("a",)])
    assert {file.parent for file in list_data_files(table.path)} == {Path(table.path)}


def test_dimension_upsert_moves_row_to_new_partition_without_stale_data(
    spark, snapshot
):
    dimension = Dimension(replace(snapshot, partition_by=["shard"]), ["code"])

    def upsert(day_offset, *members):
        updates_df = create_local_dataframe(spark, members, "code string, shard string")
        dimension.load(Run.of(day(day_offset)), updates_df)
        return collect_row_counts(dimension.rows(), "code", "surrogate_key")

    initial_keys = upsert(0, ("A", "07"), ("B", None))
    assert upsert(1, ("A", "08")) == upsert(2, ("B", "00")) == initial_keys
    for stored_df in (
        dimension.rows(),
        dimension.copy.read(),
        read_from_catalog(dimension.table),
    ):
        assert_rows(stored_df.select("code", "shard"), [("A", "08"), ("B", "00")])
    for table in (dimension.table, dimension.copy):
        assert files.names(spark, table.current().path) == ["shard=00", "shard=08"]


def test_attach_merges_schema_of_externally_written_table(spark, table, rows, caplog):
    assert (
        PartitionedTable.attach(spark, table.path) is None and "no data" in caplog.text
    )
    for batch_df in (rows(*ROWS[:2]), rows(ROWS[2]).withColumn("new", F.lit(True))):
        batch_df.write.mode("append").partitionBy("day").parquet(table.path)
    paths_before = set(Path(table.path).rglob("*"))
    attached = PartitionedTable.attach(spark, table.path, table.database)
    assert attached.partition_by == ["day"]
    assert_table_rows(
        attached, [("a", None, day(0)), ("b", None, day(1)), ("c", True, day(10))]
    )
    assert set(Path(table.path).rglob("*")) == paths_before


@pytest.mark.parametrize("renames", [2, 6, 7])
def test_interrupted_maintenance_does_not_lose_or_duplicate_retained_rows(
    table, rows, renames
):
    retained_rows = [("a", day(7)), ("a", day(7)), ("b", day(10))]
    for row in [ROWS[0], *retained_rows]:
        table.append(rows(row))
    unchanged_files = list_data_files(f"{table.path}/day={day(10)}")
    with stopping_at(files, "move", renames + 1), pytest.raises(Stop):
        maintain(table, retention_days=3)
    assert_rows(table.read_days(day(7), day(10)), retained_rows)
    maintain(table, retention_days=3)
    assert maintain(table, retention_days=3) == ([], [])
    assert_table_rows(table, retained_rows)
    assert [size.files for size in get_partition_sizes(table).values()] == [1, 1]
    assert unchanged_files < list_data_files(table.path)


def test_scratch_warehouse_does_not_modify_real_warehouse_catalog(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(common, "DATABASE", table.database.name)
    scratch = common.create_scratch_warehouse(spark)
    replace(
        table, path=f"{scratch.root}/{table.name}", database=scratch.database
    ).append(rows(ROWS[0]))
    assert common.create_scratch_warehouse(spark).database.name == table.database.name

    table.append(rows(*ROWS))
    assert common.create_scratch_warehouse(spark).database.name != table.database.name
    with pytest.raises(ValueError, match="in use"):
        scratch.database.register(table.name, scratch.root, SCHEMA)
    assert_table_rows(table, ROWS)
