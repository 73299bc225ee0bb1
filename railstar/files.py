"""Metadata operations on any Hadoop file system. This module never reads or writes table data."""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache
from typing import Any
from urllib.parse import unquote

from pyspark import SparkContext
from pyspark.sql import SparkSession

RENAME_THREADS = 8

# Spark's readers skip names that start with _ or a dot: markers, checksums and temporary files.
_VISIBLE_NAME = "[!_.]*"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _HadoopClasses:
    """Handles to the JVM classes this module uses, cached because lookups are slow."""

    def __init__(self, sc: SparkContext) -> None:
        self.configuration = sc._jsc.hadoopConfiguration()
        self.path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self.paths_of = getattr(sc._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._wrap = getattr(sc._jvm, "scala.Predef").genericWrapArray

    def texts(self, paths: Any) -> list[str]:
        """Convert a JVM array of paths to strings in one transfer, regardless of its length."""
        joined = self._wrap(paths).mkString("\0") if paths is not None else ""
        return joined.split("\0") if joined else []


_get_hadoop_classes = lru_cache(maxsize=1)(_HadoopClasses)


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop = _get_hadoop_classes(spark.sparkContext)
    hadoop_path = hadoop.path(path)
    return hadoop_path.getFileSystem(hadoop.configuration), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme and authority."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob characters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def names(spark: SparkSession, folder: str, depth: int = 1) -> list[str]:
    """List the visible entries ``depth`` levels below ``folder`` as sorted relative paths.

    Returns an empty list if the folder is missing.
    """
    hadoop = _get_hadoop_classes(spark.sparkContext)
    paths = hadoop.texts(hadoop.paths_of(_glob_statuses(spark, folder, depth)))
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def list_relative_files(
    spark: SparkSession, folder: str, *, recursive: bool = True
) -> list[str]:
    """List files under ``folder``, including hidden and empty ones, as sorted relative paths."""
    hadoop, (fs, hadoop_path) = _get_hadoop_classes(spark.sparkContext), _locate(
        spark, folder
    )
    if not fs.exists(hadoop_path):
        return []
    # listStatus expands folders but returns files as is, so only files recur in the next listing.
    level_paths = hadoop.paths_of(fs.listStatus(hadoop_path))
    entries = hadoop.texts(level_paths)
    while True:
        level_paths = hadoop.paths_of(fs.listStatus(level_paths))
        prev_entries, entries = set(entries), hadoop.texts(level_paths)
        if not recursive or prev_entries.issuperset(entries):
            prefix = qualify_path(spark, folder).rstrip("/") + "/"
            return sorted(
                path.removeprefix(prefix) for path in prev_entries.intersection(entries)
            )


def list_entries_to_depth(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """List entries ``depth`` levels below ``folder`` and shallower files, including hidden ones.

    Every file either is one of these relative paths or is under exactly one of them. Returns an
    empty list if the folder is missing.
    """
    hadoop, (fs, level_paths) = _get_hadoop_classes(spark.sparkContext), _locate(
        spark, folder
    )
    if not fs.exists(level_paths):
        return []
    for _ in range(depth):
        level_paths = hadoop.paths_of(fs.listStatus(level_paths))
    prefix = qualify_path(spark, folder).rstrip("/") + "/"
    return [path.removeprefix(prefix) for path in hadoop.texts(level_paths)]


def is_visible(name: str) -> bool:
    """Return whether a file or folder with this name is visible to Spark's readers."""
    return not name.startswith(("_", ".")) and not name.endswith("._COPYING_")


def is_empty(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` is missing or has no visible entries."""
    return len(_glob_statuses(spark, folder, 1)) == 0


def parse_partition_values(path: str) -> dict[str, str | None]:
    """Parse Hive-style partition columns and values from a path within a table."""
    pairs = (map(unquote, name.split("=")) for name in path.split("/") if "=" in name)
    return {
        column: None if value == _NULL_PARTITION else value for column, value in pairs
    }


def _glob_statuses(spark: SparkSession, folder: str, depth: int) -> Any:
    fs, pattern = _locate(spark, "/".join([literal(folder), *[_VISIBLE_NAME] * depth]))
    return fs.globStatus(pattern)


def generate_sortable_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents, unless it exists."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename ``source``, creating parent folders as needed. Fails if ``destination`` exists."""
    fs, target = _locate(spark, destination)
    if fs.exists(target):
        raise FileExistsError(destination)
    fs.mkdirs(target.getParent())
    if not fs.rename(_locate(spark, source)[1], target):
        raise OSError(f"could not move {source} to {destination}")


def move_all(spark: SparkSession, destinations: Mapping[str, str]) -> None:
    """Move each source path to its mapped destination concurrently, since renames are I/O-bound."""
    with ThreadPoolExecutor(RENAME_THREADS) as pool:
        list(pool.map(lambda pair: move(spark, *pair), destinations.items()))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, unless it exists."""
    fs, hadoop_path = _locate(spark, path)
    fs.createNewFile(hadoop_path)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create a small JSON file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file, or return None if it is missing."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent`` and delete it on exit."""
    path = f"{parent}/{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _locate(spark, path)
        fs.delete(hadoop_path, True)
