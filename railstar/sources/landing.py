"""The landing zone for raw files, and helpers that restore its files from archived lines."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar import files
from railstar.functions.columns import ColumnOrName
from railstar.operators.sizing import estimated_bytes
from railstar.sources.listing import list_file_paths
from railstar.tables.writing import SMALL_INPUT_BYTES

FEED_FILE = "rail_data.gz"
DATES_FILE = "dates.csv"
TRAIN_STATUS_FILE = "train_status.csv"
UPLOAD_FOLDER = "static_files"

LINES_PER_EXPORT_FILE = 1_000_000
SORTED_BYTES_PER_TASK = 64 * 1024 * 1024

# Per-row memory overhead of a sort, excluding the line's text and path.
_BYTES_PER_LINE = 64

_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# yyyy/MM/dd/HH/mm/area/file_name, where the area is optional.
_FEED_PATH = r"^(\d{4}/\d\d/\d\d)/(\d\d/\d\d)/(?:(.*)/)?[^/]+$"


@dataclass(frozen=True)
class LandingZone:
    """A directory of feed extractions and uploaded CSV files.

    Extractions are stored at ``yyyy/MM/dd/HH/mm/<area>/<feed_file>``. Uploads are stored in
    ``static_files/yyyy/MM/dd``, so each run reads its own date's files and past dates can be
    backfilled. Without ``dated_uploads``, every run reads them directly from ``static_files``.
    """

    spark: SparkSession
    root: str
    feed_file: str = FEED_FILE
    dated_uploads: bool = True

    def feed_folder(self, day: date) -> str:
        """Return the directory containing all extractions for ``day``."""
        return f"{self.root}/{day:%Y/%m/%d}"

    def feed_files(
        self, day: date | None = None, *, any_name: bool = False
    ) -> list[str]:
        """List feed file paths for one day or all days, relative to the landing zone.

        ``any_name`` also includes files whose name does not match ``feed_file``.
        """
        prefix = "" if day is None else f"{day:%Y/%m/%d}/"
        listed_paths = list_file_paths(
            self.spark, f"{self.root}/{prefix}", recursive=True
        )
        paths = (
            prefix + path
            for path in listed_paths
            if not path.startswith(f"{UPLOAD_FOLDER}/")
        )
        return [
            path
            for path in paths
            if any_name or path.rpartition("/")[2] == self.feed_file
        ]

    def upload_path(self, file_name: str, day: date) -> str:
        """Return the path of an uploaded CSV file for ``day``."""
        upload_dir = (
            f"{UPLOAD_FOLDER}/{day:%Y/%m/%d}" if self.dated_uploads else UPLOAD_FOLDER
        )
        return f"{self.root}/{upload_dir}/{file_name}"

    def land_feed(self, lines: DataFrame) -> list[date]:
        """Write archived feed lines to their files and return the dates written.

        ``lines`` has ``landed_at``, ``area``, ``file_name``, ``line_id`` and ``line``. All files
        are gzip-compressed, regardless of file name.
        """
        paths = land_lines(lines, self.root, archived_path(), gzip=True)
        return sorted({day_of_path(path) for path in paths})

    def land_uploads(self, lines: DataFrame) -> list[date]:
        """Write archived CSV lines to dated upload directories and return the dates written.

        ``lines`` has ``uploaded_on``, ``file_name``, ``line_id`` and ``line``.
        """
        path = F.concat_ws("/", _day_folders("uploaded_on"), "file_name")
        paths = land_lines(lines, f"{self.root}/{UPLOAD_FOLDER}", path)
        return sorted({day_of_path(path) for path in paths})


def archived_path() -> Column:
    """Build the file path for an archived feed line, relative to the landing zone."""
    # Casting a TIMESTAMP_NTZ to string preserves its wall-clock time in any session time zone.
    minute_path = F.translate(
        F.substring(F.col("landed_at").cast("string"), 1, 16), "- :", "///"
    )
    return F.concat_ws("/", minute_path, "area", "file_name")


def landing_day(feed_path: ColumnOrName) -> Column:
    """Extract the landing date from a feed file path relative to the landing zone."""
    return F.translate(F.substring(feed_path, 1, 10), "/", "-").try_cast("date")


def extraction_time(feed_path: ColumnOrName) -> Column:
    """Extract the time, as ``HHmm``, from a feed file path."""
    return F.replace(F.regexp_extract(feed_path, _FEED_PATH, 2), F.lit("/"))


def feed_area(feed_path: ColumnOrName) -> Column:
    """Extract the area from a feed file path; empty if the feed isn't split by area."""
    return F.regexp_extract(feed_path, _FEED_PATH, 3)


def land_exports(
    lines: DataFrame, root: str, *, folder_each: bool, header: str | None = None
) -> list[date]:
    """Write the lines of dated exports as text files and return the export dates.

    ``lines`` has ``exported_on``, ``line_id`` and ``line``. Large exports are split into several
    files. Each file starts with ``header`` if one is given. With ``folder_each``, each export is
    written to ``root/yyyy-MM-dd``; otherwise all files are written directly to ``root``.
    """
    part_number = F.floor(F.col("line_id") / LINES_PER_EXPORT_FILE)
    file_name = F.format_string("part%d.csv", part_number)
    path = F.concat_ws(
        "/" if folder_each else "-", F.col("exported_on").cast("string"), file_name
    )
    output_lines = lines.select(path.alias("path"), "line_id", "line")
    if header is not None:
        # Headers get a null line_id, which sorts before the data rows.
        headers = (
            output_lines.select("path").distinct().withColumn("line", F.lit(header))
        )
        output_lines = output_lines.unionByName(headers, allowMissingColumns=True)
    return sorted(
        {day_of_path(path) for path in land_lines(output_lines, root, F.col("path"))}
    )


def land_lines(
    lines: DataFrame, root: str, path: Column, *, gzip: bool = False
) -> list[str]:
    """Write each ``line`` to the new file ``root/path`` in ``line_id`` order; return the paths.

    Executors write the files in parallel to a hidden staging directory. The files are then renamed
    into place, so a streaming reader never sees a partial file. Each file is written by a single
    task, which streams it through a sort that can spill to disk.
    """
    spark = lines.sparkSession
    partitioned_lines = _repartition_by_file(
        lines.select(path.alias("path"), "line_id", "line")
    )
    sorted_lines = partitioned_lines.sortWithinPartitions("path", "line_id").drop(
        "line_id"
    )
    with files.staging_folder(spark, f"{root}/_incoming") as staging_dir:
        sorted_lines.write.partitionBy("path").options(
            **(_FAST_GZIP if gzip else {})
        ).text(staging_dir)
        target_paths = {
            f"{staging_dir}/{part_file}": files.parse_partition_values(part_file)[
                "path"
            ]
            for part_file in files.names(spark, staging_dir, depth=2)
        }
        if unsafe_paths := [
            path for path in target_paths.values() if ".." in path.split("/")
        ]:
            raise ValueError(f"{unsafe_paths[0]} would land outside {root}")
        files.move_all(
            spark,
            {part_file: f"{root}/{path}" for part_file, path in target_paths.items()},
        )
    return sorted(target_paths.values())


def _repartition_by_file(lines: DataFrame) -> DataFrame:
    """Repartition by output file, scaling the partition count so more files don't enlarge tasks.

    Text can be many times its on-disk size, so all but small inputs are measured first.
    """
    if estimated_bytes(lines) < SMALL_INPUT_BYTES:
        return lines.repartition("path")
    row_bytes = (
        F.octet_length("path")
        + F.coalesce(F.octet_length("line"), F.lit(0))
        + _BYTES_PER_LINE
    )
    total_bytes = lines.agg(F.sum(row_bytes)).first()[0] or 0
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(
        max(cores, total_bytes // SORTED_BYTES_PER_TASK + 1), "path"
    )


def _day_folders(day: str) -> Column:
    return F.translate(F.col(day).cast("string"), "-", "/")


def day_of_path(path: str) -> date | None:
    """Parse a path's leading ``yyyy/MM/dd`` or ``yyyy-MM-dd`` date; return None if it has none."""
    try:
        return date.fromisoformat(path[:10].replace("/", "-"))
    except ValueError:
        return None
