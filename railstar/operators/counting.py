"""Map-side partial counts that let the caller control how the results are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

# Enough for about three million rows with three surrogate keys each.
MAX_BUFFER_BYTES = 128 * 1024 * 1024
_ROWS_PER_BATCH = 10_000


def partial_counts(
    df: DataFrame, count_as: str, *, held_bytes: int = MAX_BUFFER_BYTES
) -> DataFrame:
    """Count identical rows without a shuffle. A row may have several partial counts to be summed.

    Each task buffers dictionary-encoded rows and flushes their counts when the buffer reaches
    ``held_bytes``. Each flush is clustered by the first column, so repeated values compress well
    in a shuffle on that column. Nested columns are not supported.
    """
    key_cols = [f"key{i}" for i in range(len(df.columns))]

    def flush_buffer(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = pa.Table.from_batches(buffer).unify_dictionaries().columns
        buffer.clear()
        dictionaries = [column.chunk(0).dictionary for column in columns]
        indices = [
            pa.chunked_array([chunk.indices for chunk in column.chunks])
            for column in columns
        ]
        groups = pa.table(indices, key_cols).group_by(key_cols, use_threads=False)
        counts = groups.aggregate([([], "count_all")]).sort_by(key_cols[0])
        for chunk in counts.to_batches(_ROWS_PER_BATCH):
            keys = [
                dictionary.take(chunk[name])
                for dictionary, name in zip(dictionaries, key_cols)
            ]
            yield pa.record_batch([*keys, chunk["count_all"]], [*key_cols, "count"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(
                pa.record_batch(
                    [key.dictionary_encode() for key in batch.columns], key_cols
                )
            )
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= held_bytes:
                yield from flush_buffer(buffer)
                buffered_bytes = 0
        if buffer:
            yield from flush_buffer(buffer)

    keys_df = df.toDF(*key_cols)
    schema = StructType([*keys_df.schema, StructField("count", LongType())])
    return keys_df.mapInArrow(count_partition, schema).toDF(*df.columns, count_as)
