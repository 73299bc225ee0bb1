"""Byte-level BPE as a monoid: encodings of adjacent spans are combined by tree reduction.

A token sequence is the encoding of its bytes if and only if each adjacent pair re-encodes to itself
in isolation, because the first merge across a token boundary would also happen with only those two
tokens present. Joining two encodings therefore re-encodes a window around the boundary and expands
it until the pairs at both edges are stable. Tokens outside the window are then provably unchanged.

Tree reduction takes near-linear time for pieces of any length, and small subtrees repeat so often
that most are cache hits. Within a batch of texts, each distinct word is split and encoded once.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from heapq import heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstar.llm.batches import BYTES_PER_SLICE, iter_batch_slices, text_buffers
from railstar.llm.frames import (
    compute,
    select_with_passthrough,
    text_or_empty,
    restore_with_results,
)
from railstar.llm.unicode_16 import find_all

# Standard byte-level pre-tokenization: contractions, letters, digits, other characters, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MEMO_ENTRIES = 1 << 18
LONGEST_MEMO_KEY = 64
TOKENS_PER_LEAF = 512
BYTES_PER_DICTIONARY = 32 << 20

# Second-to-last bytes of the UTF-8 encodings of non-ASCII whitespace characters.
_WIDE_BLANK_BYTES = (0x80, 0x81, 0x9A, 0xC2)

Tokens = tuple[int, ...]


class _BoundedCache(dict):
    """Cache of a function's results for short keys, cleared when it reaches capacity."""

    def __init__(self, function: Callable) -> None:
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= LONGEST_MEMO_KEY:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[key] = value
        return value


@dataclass
class BytePairCodec:
    """Byte-level BPE tokenizer whose token ids are also their merge ranks."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a file with one Base64 token and its rank per line. Executors don't need it."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: str) -> list[int]:
        """Return the token ids of ``text``, encoding each pattern match independently."""
        return list(
            chain.from_iterable(map(self._pieces.__getitem__, self._split(text)))
        )

    def encode_batch(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the same ids as ``encode`` for each text, a few megabytes of input at a time."""
        texts = texts.cast(pa.string())
        if self.pattern == SPLIT_PATTERN:
            for batch in _iter_text_batches(texts, BYTES_PER_DICTIONARY):
                yield from self._by_distinct_words(batch)
        else:
            # A custom pattern may match across word boundaries.
            yield from map(
                self._encode_each, _iter_text_batches(texts, BYTES_PER_SLICE)
            )

    def decode(self, ids: Sequence[int]) -> bytes:
        """Decode ``ids`` to bytes by tree reduction. An unknown id raises ``KeyError``."""
        if len(ids) <= TOKENS_PER_LEAF:
            return b"".join(map(self._spellings.__getitem__, ids))
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Merge the encodings of two adjacent spans. The empty encoding is the identity."""
        if not left or not right:
            return left or right
        reencoded = self._windows
        start = len(left) - 1
        stop = 1
        while True:
            window = reencoded[left[start:] + right[:stop]]
            if start and reencoded[edge := (left[start - 1], window[0])] != edge:
                start = max(2 * start - len(left), 0)
            elif (
                stop < len(right)
                and reencoded[edge := (window[-1], right[stop])] != edge
            ):
                stop *= 2
            else:
                return left[:start] + window + right[stop:]

    def _by_distinct_words(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        offsets, data = text_buffers(texts)
        chunks = list(iter_batch_slices(np.diff(offsets), BYTES_PER_SLICE))
        starts = [
            _word_starts(data, offsets[chunk.start : chunk.stop + 1])
            for chunk in chunks
        ]
        starts = np.concatenate([*starts, offsets[-1:]])
        words = pa.StringArray.from_buffers(
            len(starts) - 1, *map(pa.py_buffer, (starts, data))
        )
        words = words.dictionary_encode()
        encoded = self._encode_each(words.dictionary)
        word_offsets = starts.searchsorted(offsets)
        for chunk in chunks:
            bounds = word_offsets[chunk.start : chunk.stop + 1]
            tokens = encoded.take(words.indices[bounds[0] : bounds[-1]])
            yield pa.ListArray.from_arrays(
                tokens.offsets.take(bounds - bounds[0]), tokens.values
            )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = array("i"), array("i", [0])
        for batch in _iter_text_batches(texts, BYTES_PER_SLICE):
            for text in batch.to_pylist():
                ids.fromlist(self.encode(text))
                offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

    def _encode_piece(self, piece: str) -> Tokens:
        data = piece.encode()
        # A piece in the vocabulary maps directly to its token, even if no merges produce it.
        return (self.ranks[data],) if data in self.ranks else self._reduce(data)

    def _reduce(self, data: bytes) -> Tokens:
        if len(data) <= 1:
            return (self.ranks[data],) if data else ()
        cache, middle = self._halves, len(data) // 2
        return self.join(cache[data[:middle]], cache[data[middle:]])

    def _reencode(self, window: Tokens) -> Tokens:
        """Re-encode a window's bytes, merging the lowest rank first and the leftmost on ties."""
        data = self.decode(window)
        ranks = self.ranks
        merge_heap = []
        size = len(data)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))

        def push_candidate(start: int, end: int) -> None:
            if (rank := ranks.get(data[start:end])) is not None:
                heappush(merge_heap, (rank, start, end))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while merge_heap:
            _, start, end = heappop(merge_heap)
            middle = ends[start]
            if start < middle < end and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                if start:
                    push_candidate(prev_starts[start], end)
                if end < size:
                    push_candidate(start, ends[end])
        return tuple([ranks[data[start:end]] for start, end in enumerate(ends) if end])

    @cached_property
    def _split(self) -> Callable[[str], list[str]]:
        return partial(find_all, regex.compile(self.pattern))

    @cached_property
    def _spellings(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def _pieces(self) -> _BoundedCache:
        return _BoundedCache(self._encode_piece)

    @cached_property
    def _halves(self) -> _BoundedCache:
        return _BoundedCache(self._reduce)

    @cached_property
    def _windows(self) -> _BoundedCache:
        return _BoundedCache(self._reencode)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern}


def _iter_text_batches(texts: pa.Array, target_size: int) -> Iterator[pa.Array]:
    return (
        texts[chunk]
        for chunk in iter_batch_slices(pc.binary_length(texts).to_numpy(), target_size)
    )


def _word_starts(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Return byte offsets that no ``SPLIT_PATTERN`` match or lookahead crosses.

    These are the start of each text and any space or line feed after known non-whitespace.
    """
    span = data[borders[0] : borders[-1]]
    separators = np.flatnonzero((span == ord(" ")) | (span == ord("\n")))
    prev_byte, second_prev_byte = (
        span.take(separators - lag, mode="clip") for lag in (1, 2)
    )
    may_be_unicode_space = (prev_byte >= 0x80) & np.isin(
        second_prev_byte, _WIDE_BLANK_BYTES
    )
    is_start = np.zeros(len(span) + 1, bool)
    is_start[separators] = (prev_byte > ord(" ")) & ~may_be_unicode_space
    is_start[borders - borders[0]] = True
    return (np.flatnonzero(is_start[:-1]) + borders[0]).astype(np.int32)


def encode_texts(
    df: DataFrame,
    codec: BytePairCodec,
    *,
    text_column: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column for each full text, without special tokens or a shuffle.

    If ``decode`` is set, the same pass also decodes the ids into a binary ``decoded`` column.
    Existing columns with these names are replaced. Null and empty texts produce empty arrays. Rows
    are encoded independently, so duplicates are preserved and empty input gives empty output.
    """

    def maybe_decode(ids: pa.ListScalar) -> bytes | None:
        return codec.decode(ids.values.to_numpy().tolist()) if decode else None

    @F.arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in chain.from_iterable(map(codec.encode_batch, batches)):
            decoded = pa.array(map(maybe_decode, id_lists), pa.binary())
            yield pa.StructArray.from_arrays(
                [id_lists, decoded], ["token_ids", "decoded"]
            )

    encoded_df = compute(
        select_with_passthrough(df, text=text_column),
        coded=encode(text_or_empty("text")),
    )
    output_columns = ("token_ids", "decoded") if decode else ("token_ids",)
    return restore_with_results(
        df, encoded_df, {name: f"coded.{name}" for name in output_columns}
    )


def decode_tokens(
    df: DataFrame, codec: BytePairCodec, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace a binary ``decoded`` column. Sliced ids may decode to partial characters.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """

    def try_decode(ids: list[int] | None) -> bytes | None:
        try:
            return None if ids is None else codec.decode(ids)
        except KeyError:
            return None

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array((try_decode(ids.as_py()) for ids in id_lists), pa.binary())

    return restore_with_results(
        df, select_with_passthrough(df, ids=ids_column), {"decoded": decode("ids")}
    )
