"""Fallback reader for files that Spark rejects: corrupt files, and hidden or unusual file names.

Tasks open these through Arrow filesystems. Valid feed files never use this code path.
"""

from __future__ import annotations

import gzip
import io
import re
import sys
import zlib
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from railstar import files
from railstar.sources.inline import create_local_dataframe

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRUNCATED, DAMAGED = "truncated", "damaged"

_GZIP_MAGIC = b"\x1f\x8b"
_LINES_PER_BATCH = 2000


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow filesystem and a path within it, for use in tasks."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    scheme, authority, uri_path = re.fullmatch(
        "(?s)([^:]+)://([^/]*)(.*)", path
    ).groups()
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, base_path.rstrip("/") + uri_path


def read_recoverable_lines(
    spark: SparkSession, root: str, paths: Sequence[str]
) -> DataFrame:
    """Read each recoverable ``line`` of the given files under ``root``, with its ``source_file``.

    Gzip is detected by content. A truncated or corrupt file produces one extra row with a null
    ``line`` and a ``fault``. Filesystem errors don't imply a corrupt file, so they are raised.
    """
    root_uri = files.qualify_path(spark, root)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            rows = _lines(f"{root_uri}/{path}")
            while chunk := list(islice(rows, _LINES_PER_BATCH)):
                columns = [
                    pa.array(c, pa.string())
                    for c in ([path] * len(chunk), *zip(*chunk))
                ]
                yield pa.record_batch(columns, ["source_file", "line", "fault"])

    paths_df = create_local_dataframe(spark, zip(paths), "path string").repartition(
        max(len(paths), 1)
    )
    return paths_df.mapInArrow(
        read_files, "source_file string, line string, fault string"
    )


def _lines(path: str) -> Iterator[tuple[str | None, str | None]]:
    filesystem, file_path = resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as file:
        header = file.read(len(_GZIP_MAGIC))
        file.seek(0)
        is_gzip = header == _GZIP_MAGIC or path.endswith(".gz")
        if is_gzip and len(header) < len(_GZIP_MAGIC):
            yield None, TRUNCATED
            return
        content = gzip.GzipFile(fileobj=file, mode="rb") if is_gzip else file
        try:
            for line in io.TextIOWrapper(content, "utf-8-sig", "replace"):
                yield line.removesuffix("\n"), None
        except EOFError:
            yield None, TRUNCATED
        except (gzip.BadGzipFile, zlib.error):
            yield None, DAMAGED
