"""Helpers for applying Python functions to Arrow batches with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from railstar.functions.columns import ColumnOrName
from railstar.llm.frames import text_or_empty

BYTES_PER_SLICE = 2 << 20


def iter_batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices that fit ``target_size``, excluding their last item."""
    batch_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def map_texts(
    text: ColumnOrName, function: Callable[[list[str]], Sequence], result_type: str
) -> Column:
    """Apply ``function``, which returns one value per text, in batches of a few megabytes.

    Nulls are passed as empty strings. ``result_type`` is the return type as a DDL string.
    """
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    @F.arrow_udf(data_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_batch_slices(
                pc.binary_length(texts).to_numpy(), BYTES_PER_SLICE
            ):
                yield pa.array(function(texts[chunk].to_pylist()), arrow_type)

    return map_batches(text_or_empty(text))


def text_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets, including the final end offset, and data buffer of a string array."""
    if not len(texts):
        return np.zeros(1, np.int32), np.empty(0, np.uint8)
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return offsets, np.frombuffer(data_buffer or b"", np.uint8)
