"""Tests for replaying an exported feed through the stream in successive batches."""

import json
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from railstar.queries import streams
from railstar.sources.landing import FEED_FILE
from tests.support import assert_rows


def test_single_day_feed_is_replayed_in_two_batches(spark, tmp_path, monkeypatch):
    lines = [
        {
            "line_id": line_id,
            "landed_at": datetime(2025, 3, 10, 6),
            "area": area,
            "file_name": FEED_FILE,
            "line": json.dumps({"TiplocV1": {"tiploc_code": area.upper()}}),
        }
        for line_id, area in enumerate(["east", "west"])
    ]
    pq.write_table(pa.Table.from_pylist(lines), tmp_path / "feed_lines.parquet")
    file_counts = []
    start_stream = streams.feed_to_bronze

    def count_files_and_start_stream(zone, warehouse):
        file_counts.append(len(zone.feed_files(date(2025, 3, 10))))
        return start_stream(zone, warehouse)

    monkeypatch.setattr(streams, "feed_to_bronze", count_files_and_start_stream)
    loaded_df = streams.stream_feed_to_bronze(spark, str(tmp_path))
    assert file_counts == [1, 2]
    assert_rows(
        loaded_df,
        [("location", date(2025, 3, 10), code, 1) for code in ("EAST", "WEST")],
    )
