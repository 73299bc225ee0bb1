"""Write partitioned Parquet files without sorting the rows first.

By default, a task sorts its rows by partition so that only one file is open at a time. The sort
buffers rows uncompressed, at roughly 30 times their file size, or spills them to disk. With one
open file per partition, a task only buffers each file's current row group, which is compressed.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from railstar.functions.columns import quoted
from railstar.operators.sizing import estimated_bytes

# A task that reaches this many output partitions falls back to sorting its remaining rows.
MAX_OPEN_FILES = 100
MIN_ROWS_PER_FILE = 10_000

# Below this size, a shuffle takes about as long as checking whether one is needed.
SMALL_INPUT_BYTES = 1024 * 1024

# Surrogate keys dominate a fact table's size, and Snappy can't compress their random hex digits.
_DEFAULT_CODEC = "zstd"

# Once a column's dictionary is full, Parquet falls back to plain encoding. The default of
# 1 MiB holds 26,000 surrogate keys; this size holds about 200,000.
_DICTIONARY_BYTES = 8 * 1024 * 1024

_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
_WRITER_SESSIONS: WeakKeyDictionary[SparkSession, SparkSession] = WeakKeyDictionary()
_LOCK = threading.Lock()


def is_clustered(stored_df: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether ``stored_df`` can be written without a shuffle and still avoid small files.

    The check only reads the partition columns.
    """
    if estimated_bytes(stored_df) < SMALL_INPUT_BYTES:
        return False
    with_task_id = stored_df.withColumn("_task", F.spark_partition_id())
    file_stats = with_task_id.groupBy("_task", *map(quoted, partition_by)).agg(
        F.count("*").alias("_rows")
    )
    task_stats = file_stats.groupBy("_task").agg(
        F.count("*").alias("files"), F.sum("_rows").alias("rows")
    )
    under_file_limit = F.max("files") < MAX_OPEN_FILES
    meets_min_rows = F.sum("rows") >= F.sum("files") * MIN_ROWS_PER_FILE
    return bool(task_stats.agg(under_file_limit & meets_min_rows).first()[0])


@contextmanager
def unsorted_writer(rows: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield a writer like ``rows.write`` that uses concurrent output files instead of sorting.

    Spark only exposes this as a session-level setting, and changing it would break writes running
    in other threads. The DataFrame is therefore passed to a second session via a global temp view.
    """
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    codec = spark.conf.get("spark.sql.parquet.compression.codec", _DEFAULT_CODEC)
    options = {"compression": codec, "parquet.dictionary.page.size": _DICTIONARY_BYTES}
    # Add a dummy column so that dropping the view doesn't also uncache the input DataFrame.
    rows.withColumn(view_name, F.lit(0)).createGlobalTempView(view_name)
    try:
        qualified_name = f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        yield _get_writer_session(spark).table(qualified_name).drop(
            view_name
        ).write.options(**options)
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _get_writer_session(spark: SparkSession) -> SparkSession:
    """Get or create the writer session for ``spark`` and sync its configuration."""
    with _LOCK:
        if spark not in _WRITER_SESSIONS:
            _WRITER_SESSIONS[spark] = spark.newSession()
        session = _WRITER_SESSIONS[spark]
        target_conf = _WRITER_SETTINGS | spark.conf.getAll
        current_conf = session.conf.getAll
        for key in current_conf.keys() - target_conf.keys():
            session.conf.unset(key)
        for key, value in target_conf.items() - current_conf.items():
            session.conf.set(key, value)
        return session
