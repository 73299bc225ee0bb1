"""Tests for landing, listing and reading raw files. All malformed lines are synthetic."""

import gzip
from datetime import datetime
from pathlib import Path

import pytest

from railstar import files
from railstar.plans.demux import QUARANTINE, demux_feed
from railstar.queries.feed import landing_file_listing
from railstar.schemas import (
    FEED_RECORD_SCHEMAS,
    LOCATION_TYPE,
    SCHEDULE_TYPE,
    to_table_schema,
    record,
)
from railstar.sources import feed, landing
from railstar.sources.delimited import infer_types, read_csv
from railstar.sources.discovery import discover_schema
from railstar.sources.inline import create_local_dataframe
from railstar.sources.listing import list_files
from tests.samples import (
    day,
    land_feed,
    location_line,
    schedule,
    schedule_line,
    stop,
    table,
    write_file,
)
from tests.support import assert_rows, get_physical_plan

END = '{"EOF": true}'


def feed_lines(spark, area, file_name, *lines):
    metadata = {
        "landed_at": datetime(2025, 3, 3, 0, 4),
        "area": area,
        "file_name": file_name,
    }
    rows = [
        metadata | {"line_id": line_id, "line": line}
        for line_id, line in enumerate(lines)
    ]
    return table(spark, "feed_lines", rows[::-1]).repartition(3)


def test_landing_restores_each_file_byte_for_byte(spark, zone):
    lines = ["zeta", "", "  ", 'Café, "🚆"\t\\', "alpha"]
    lines_df = feed_lines(spark, "north 100%", "rail_data.gz", *lines)
    assert zone.land_feed(
        lines_df.union(feed_lines(spark, "a=b", "notes.txt", "x"))
    ) == [day(0)]
    minute_dir = Path(zone.root, "2025/03/03/00/04")
    content = gzip.decompress((minute_dir / "north 100%/rail_data.gz").read_bytes())
    assert content.decode() == "\n".join(lines) + "\n"
    assert gzip.decompress((minute_dir / "a=b/notes.txt").read_bytes()) == b"x\n"
    path = "2025/03/03/00/04/north 100%/rail_data.gz"
    assert_rows(feed.read_lines(zone), [(path, line, False) for line in lines])


def test_landing_rejects_overwrites_and_path_traversal(spark, zone):
    zone.land_feed(feed_lines(spark, "north", "rail_data.gz", "first"))
    with pytest.raises(FileExistsError):
        zone.land_feed(feed_lines(spark, "north", "rail_data.gz", "second"))
    with pytest.raises(ValueError, match="outside"):
        zone.land_feed(feed_lines(spark, "../../../../../..", "rail_data.gz", "third"))
    assert_rows(feed.read_lines(zone).select("line"), [("first",)])


def test_large_export_is_split_into_files_with_headers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "LINES_PER_EXPORT_FILE", 2)
    rows = [{"line_id": n, "exported_on": day(0), "line": str(n)} for n in range(3)]
    lines_df = table(spark, "user_lines", rows)
    assert landing.land_exports(
        lines_df, str(tmp_path), folder_each=True, header="ID"
    ) == [day(0)]
    parts = sorted((tmp_path / "2025-03-03").glob("[!.]*"))
    assert [part.read_text() for part in parts] == ["ID\n0\n1\n", "ID\n2\n"]


def test_list_files_supports_recursion_and_patterns(spark, tmp_path):
    for name in ["top.gz", "a/b/deep.gz", "a/deep.gz.bak", "a/_SUCCESS", "a/.deep.crc"]:
        write_file(tmp_path / name, "x")
    write_file(tmp_path / "_c/.empty")
    (tmp_path / "folder.gz").mkdir()

    def list_paths(root, *pattern, **options):
        files_df = list_files(spark, str(root), *pattern, **options)
        return sorted(row.path for row in files_df.collect())

    assert list_paths(tmp_path) == ["top.gz"]
    all_paths = ["_c/.empty", "a/b/deep.gz", "a/deep.gz.bak", "top.gz"]
    assert list_paths(tmp_path, recursive=True) == all_paths
    assert list_paths(tmp_path, r"p\.gz$", recursive=True) == ["a/b/deep.gz", "top.gz"]
    assert list_paths(tmp_path / "missing", recursive=True) == []


def test_day_directories_are_listed_only_on_executors(spark, tmp_path, monkeypatch):
    root = tmp_path / "zone [1] 100%"
    day_dirs = ["2025/03/03", "2025/03/04"]
    names = ["00/04/a+b %20é/rail_data.gz", "00/04/_hidden/.empty", "stray"]
    paths = [f"{day_dir}/{name}" for day_dir in day_dirs for name in names] + [
        "2025/03/note"
    ]
    for path in [
        *paths,
        f"{day_dirs[0]}/_SUCCESS",
        f"{day_dirs[0]}/_temporary/0/x",
        "_incoming/a/b/c",
    ]:
        write_file(root / path)
    driver_paths = []
    original_texts = files._HadoopClasses.texts
    monkeypatch.setattr(
        files._HadoopClasses,
        "texts",
        lambda *args: driver_paths.extend(original_texts(*args))
        or original_texts(*args),
    )
    assert_rows(list_files(spark, str(root), recursive=True), list(zip(paths)))
    assert not any(
        f"{day_dir}/" in path for day_dir in day_dirs for path in driver_paths
    )


def test_recursive_listings_share_one_directory_traversal(spark, sample_exports):
    listings_df = landing_file_listing(spark, sample_exports)
    plan = listings_df._jdf.queryExecution().optimizedPlan().toString()
    # The second MapInArrow node lists the top-level directory.
    assert plan.count("MapInArrow") == 2


def test_reads_only_feed_files_for_requested_day(zone):
    for path in [
        "03/00/04/rail_data.gz",
        "03/18/30/a/rail_data.gz",
        "03/00/04/old_rail_data.gz",
    ]:
        write_file(f"{zone.root}/2025/03/{path}", path[3:8])
    write_file(f"{zone.root}/2025/03/04/00/04/rail_data.gz", "next day")
    assert_rows(feed.read_lines(zone, day(0)).select("line"), [("00/04",), ("18/30",)])
    assert feed.read_lines(zone, day(2)).isEmpty()


def test_selects_latest_complete_extraction_per_area(zone):
    for folder, last_line in [
        ("00/04/north", END),
        ("09/00/north", END),
        ("18/30/north", '{"EOF": tr'),
        ("00/04/south", END),
        ("09/00/south", '{"EOF": false}'),
        ("00/04/west", '{"EOF": "true"}'),
    ]:
        write_file(
            f"{zone.feed_folder(day(0))}/{folder}/rail_data.gz", folder, last_line
        )
    truncated_file = Path(zone.feed_folder(day(0)), "23/00/south/rail_data.gz")
    write_file(truncated_file, *range(1000), END)
    truncated_file.write_bytes(truncated_file.read_bytes()[:500])
    with feed.unpack(zone, zone.feed_files(day(0)), skip_truncated=True) as unpacked:
        latest_paths = unpacked.latest_extractions()
    assert latest_paths == [
        f"2025/03/03/{subdir}/rail_data.gz" for subdir in ("00/04/south", "09/00/north")
    ]


def test_shuffles_only_oversized_files_before_parsing_and_preserves_order(
    zone, monkeypatch
):
    monkeypatch.setattr(feed, "SMALL_FILE_BYTES", 500)
    codes_by_time = {
        "00/04": [str(i * 7919 % 500) for i in range(500)],
        "09/00": ["B", "A"],
    }
    for time, codes in codes_by_time.items():
        land_feed(zone, day(0), *(location_line(code, None) for code in codes), at=time)
    lines_df = feed.read_lines(zone, day(0))
    assert_rows(lines_df.groupBy("oversized").count(), [(True, 500), (False, 2)])
    records_df = feed.parse_records(lines_df, LOCATION_TYPE)
    assert "from_json" not in get_physical_plan(records_df).split("Exchange")[1]

    rows = sorted(
        records_df.collect(), key=lambda row: (row.source_file, row.record_id)
    )
    assert [row.tiploc_code for row in rows] == [
        *codes_by_time["00/04"],
        *codes_by_time["09/00"],
    ]
    assert len({row.record_id for row in rows}) == len(rows)

    # Corrupt the small file to verify that the oversized file's scan never opens it.
    Path(zone.feed_folder(day(0)), "09/00/rail_data.gz").write_bytes(b"no gzip at all")
    assert lines_df.filter("oversized").count() == 500


def test_undeclared_fields_are_discovered_at_any_depth(zone):
    line = schedule_line(schedule("T1", [stop("A", Line="fast")], coaches=8))
    write_file(f"{zone.feed_folder(day(0))}/00/04/rail_data.gz", line, "{cut")
    fields = ["cif_train_uid", "coaches", "schedule_segment.schedule_location[0].Line"]
    with feed.unpack(zone, zone.feed_files(day(0))) as unpacked:
        records_df = unpacked.records(SCHEDULE_TYPE)
        schema = discover_schema(
            records_df, to_table_schema(FEED_RECORD_SCHEMAS[SCHEDULE_TYPE]), record()
        )
        assert_rows(
            feed.parse_json_content(records_df, schema).selectExpr(*fields),
            [("T1", 8, "fast")],
        )


def test_demux_preserves_record_fields_and_quarantines_rejected_lines(zone, tmp_path):
    path = "2025/03/03/00/04/rail_data.gz"
    location_json = location_line("A", "Elm", lifts=2)
    write_file(f"{zone.root}/{path}", location_json, " ", "{cut", '{"New": {}}', END)
    for _ in range(2):
        tables = demux_feed(zone, str(tmp_path / "records"))
    assert_rows(
        tables[LOCATION_TYPE].rows().select("description", "lifts"), [("Elm", 2)]
    )
    assert tables[SCHEDULE_TYPE].rows().isEmpty()
    rejected_rows = [
        ("malformed", "{cut", path, day(0)),
        ("unknown", '{"New": {}}', path, day(0)),
    ]
    assert_rows(tables[QUARANTINE].rows(), rejected_rows)


def test_csv_fields_are_read_as_strings(spark, tmp_path):
    path = str(tmp_path / "upload.csv")
    assert read_csv(spark, path) is None
    lines = [
        "b,a",
        '007,"x, ""y"""',
        "",
        "  ",
        " 1 ,,extra",
        "#short",
        '"",\\',
        "b,a",
        "\t",
    ]
    write_file(path, *lines)
    df = read_csv(spark, path)
    assert df.columns == ["b", "a"]
    expected = [
        ("007", 'x, "y"'),
        (" 1 ", None),
        ("#short", None),
        (None, "\\"),
        ("b", "a"),
    ]
    assert_rows(df, [*expected, ("\t", None)])


def test_infers_narrowest_compatible_type_per_column(spark):
    columns = [
        ("int", "-2147483648", "+7"),
        ("bigint", "1", "2147483648"),
        ("double", "1", "9223372036854775808"),
        ("double", ".5", "1e3"),
        ("date", None, "2024-02-29"),
        ("string", "2024-02-29", "2025-02-29"),
        ("string", "2024-02-29", "1"),
        ("string", "1", " 2"),
        ("string", "true", "false"),
        ("string", None, None),
    ]
    expected_types, *rows = zip(*columns)
    raw_df = create_local_dataframe(
        spark, rows, ", ".join(f"c{n} string" for n in range(len(expected_types)))
    )
    typed_df, profiles = infer_types(raw_df)
    assert [profile.inferred_type for profile in profiles] == list(expected_types)
    assert [dtype for _, dtype in typed_df.dtypes] == list(expected_types)
    assert [profile.non_null_count for profile in profiles] == [
        2,
        2,
        2,
        2,
        1,
        2,
        2,
        2,
        2,
        0,
    ]
    assert typed_df.collect()[1][:4] == (7, 2**31, 2.0**63, 1000.0)
