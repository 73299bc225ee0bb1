"""File listings as DataFrames, and source file lineage for scanned rows."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar import files
from railstar.sources.inline import create_local_dataframe
from railstar.sources.raw_files import resolve_filesystem

# Directories at this depth are distributed across tasks. In a landing zone they are yyyy/MM/dd.
BRANCH_DEPTH = 3
TASKS_PER_CORE = 4

_SCHEME_AND_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"

# Checksum files, job success markers, and temporary directories of in-progress writes.
_IGNORED_PATHS_PATTERN = re.compile(
    r"(^|/)(\.[^/]*\.crc|_SUCCESS)$|(^|/)_temporary/\d+/|^_incoming/"
)


def _relative_to(spark: SparkSession, root: str, path: Column) -> Column:
    prefix = (
        re.sub(_SCHEME_AND_AUTHORITY, "", files.qualify_path(spark, root)).rstrip("/")
        + "/"
    )
    return F.substr(
        F.regexp_replace(path, _SCHEME_AND_AUTHORITY, ""), F.lit(len(prefix) + 1)
    )


def source_file(spark: SparkSession, root: str) -> Column:
    """Return each row's file path relative to ``root``, for a scan of files under ``root``."""
    # The scan reports a URI, where "+" is literal. Escape it so it isn't decoded as a space.
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return _relative_to(spark, root, path).alias("source_file")


def list_file_paths(
    spark: SparkSession, root: str, *, recursive: bool = False
) -> list[str]:
    """Return the sorted relative paths of the files in ``root``, without opening them.

    Unlike a Spark scan, this includes empty files and names starting with ``_`` or ``.``. Only
    checksums, success markers and uncommitted job output are excluded. A missing directory yields
    an empty list.
    """
    paths = files.list_relative_files(spark, root, recursive=recursive)
    return [path for path in paths if not _IGNORED_PATHS_PATTERN.search(path)]


def list_files(
    spark: SparkSession,
    root: str,
    pattern: str | None = None,
    *,
    recursive: bool = False,
) -> DataFrame:
    """List the same files as ``list_file_paths`` in a ``path`` column, optionally regex-filtered.

    The listing is lazy and unordered: tasks traverse the directories through Arrow filesystems each
    time the result is computed. Only the top ``BRANCH_DEPTH`` levels are listed up front, to
    distribute that work.
    """
    root_uri = files.qualify_path(spark, root).rstrip("/") + "/"

    def walk_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root_uri)
        for start_path in (
            base_path + path for batch in batches for path in batch["path"].to_pylist()
        ):
            entry = filesystem.get_file_info(start_path)
            selector = fs.FileSelector(
                start_path, allow_not_found=True, recursive=recursive
            )
            entries = [entry] if entry.is_file else filesystem.get_file_info(selector)
            relative_paths = (
                info.path.removeprefix(base_path) for info in entries if info.is_file
            )
            paths = [
                path
                for path in relative_paths
                if not _IGNORED_PATHS_PATTERN.search(path)
            ]
            yield pa.record_batch([pa.array(paths, pa.string())], ["path"])

    start_paths = (
        files.list_entries_to_depth(spark, root, BRANCH_DEPTH) if recursive else [""]
    )
    num_tasks = min(
        max(len(start_paths), 1), TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    start_paths_df = create_local_dataframe(
        spark, zip(start_paths), "path string"
    ).repartition(num_tasks)
    listing_df = start_paths_df.mapInArrow(walk_directories, "path string")
    return listing_df.filter(F.col("path").rlike(pattern)) if pattern else listing_df
