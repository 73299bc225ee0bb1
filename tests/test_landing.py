"""Tests that each landing task sorts a bounded amount of data."""

from pathlib import Path

from pyspark.sql import functions as F

from railstar import files
from railstar.sources import landing
from railstar.workspace import materialize

LINES_PER_FILE = 800


def make_archive_lines(spark, file_count):
    """Generate synthetic lines, interleaved across files and out of order."""
    row_id = F.col("id")
    return spark.range(file_count * LINES_PER_FILE).select(
        F.format_string("%d.txt", row_id % file_count).alias("file_name"),
        (-row_id).alias("line_id"),
        F.format_string("%06d %s", row_id, F.sha2(row_id.cast("string"), 512)).alias(
            "line"
        ),
    )


def land(lines_df, root, monkeypatch):
    """Land ``lines_df`` under ``root`` and return the ID of the task that wrote each file."""
    move_all, task_ids = files.move_all, []

    def spy_move_all(spark, moves):
        task_ids.extend(Path(part_file).name.split("-")[1] for part_file in moves)
        move_all(spark, moves)

    with monkeypatch.context() as patch:
        patch.setattr(files, "move_all", spy_move_all)
        patch.setattr(landing, "SORTED_BYTES_PER_TASK", 100_000, raising=False)
        landing.land_lines(lines_df, str(root), F.col("file_name"))
    return task_ids


def test_landing_parallelism_scales_with_file_count(spark, tmp_path, monkeypatch):
    task_ids = land(materialize(make_archive_lines(spark, 60)), tmp_path, monkeypatch)
    assert len(task_ids) == 60
    assert max(map(task_ids.count, task_ids)) <= 4
    for file_index in range(60):
        row_ids = [
            int(line[:6])
            for line in (tmp_path / f"{file_index}.txt").read_text().splitlines()
        ]
        assert row_ids == list(range(file_index, 60 * LINES_PER_FILE, 60))[::-1]
