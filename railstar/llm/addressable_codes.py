"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for 32-bit ids.

Each id is split into chunks, low bits first. Level 0 holds the first chunk of every id, level 1 the
second chunk of those that need one, and so on. A continuation bitmap per level marks the chunks
that have a successor, whose position in the next level is the number of preceding set bits. A rank
directory gives that count in constant time, allowing random access without decoding adjacent ids.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

# The rank directory has a 64-bit count per superblock and a 16-bit count per 64-bit bitmap word.
WORDS_PER_SUPERBLOCK = 1024
BITS_PER_MARK = 1.25

CHUNKS_PER_STEP = 1 << 16


def optimal_bit_widths(ids: np.ndarray) -> list[int]:
    """Return per-level bit widths that minimise encoded size, including bitmaps and directories."""
    bits = max(int(ids.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {bits: (0, [])}
    for start in reversed(range(bits)):
        num_ids = np.count_nonzero(ids >= 1 << start) if start else len(ids)
        best[start] = min(
            (
                num_ids * (end - start + BITS_PER_MARK * (end < bits)) + cost,
                [end - start, *widths],
            )
            for end, (cost, widths) in best.items()
        )
    return best[0][1]


def encode_to_arrays(ids: np.ndarray) -> dict[str, np.ndarray]:
    """Encode unsigned 32-bit ``ids`` as the named arrays that ``AddressableCodes`` reads."""
    widths = optimal_bit_widths(ids)
    arrays = {
        "length": np.array([len(ids)], "<i8"),
        "widths": np.array(widths, np.uint8),
    }
    for level, width in enumerate(widths):
        arrays[f"chunks{level}"] = _pack_bits(ids, width)
        if level < len(widths) - 1:
            has_next = ids >= 1 << width
            bitmap = np.packbits(has_next, bitorder="little")
            # Always pad so that a rank query one past the last position stays in bounds.
            bitmap = np.pad(bitmap, (0, 8 - len(bitmap) % 8)).view("<u8")
            counts = np.bitwise_count(bitmap)
            ranks = np.cumsum(counts, dtype="<i8") - counts
            coarse_ranks = ranks[::WORDS_PER_SUPERBLOCK]
            fine_ranks = (
                ranks - np.repeat(coarse_ranks, WORDS_PER_SUPERBLOCK)[: len(ranks)]
            )
            arrays[f"marks{level}"] = bitmap
            arrays[f"coarse_ranks{level}"] = coarse_ranks
            arrays[f"fine_ranks{level}"] = fine_ranks.astype("<u2")
            ids = ids.compress(has_next) >> width
    return arrays


def _pack_bits(ids: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the low ``width`` bits of each id, adding 8 padding bytes for full-word reads."""
    parts = []
    for start in range(0, len(ids), CHUNKS_PER_STEP):
        id_bytes = ids[start : start + CHUNKS_PER_STEP].astype("<u4").view(np.uint8)
        bits = np.unpackbits(id_bytes, bitorder="little").reshape(-1, 32)
        parts.append(np.packbits(bits[:, :width], bitorder="little"))
    return np.concatenate([*parts, np.zeros(8, np.uint8)])


class AddressableCodes:
    """Random-access reader for encoded ids that loads only the words each lookup needs."""

    def __init__(self, arrays: Mapping[str, np.ndarray]) -> None:
        self._arrays = arrays
        self.widths: list[int] = arrays["widths"].tolist()

    def __len__(self) -> int:
        return int(self._arrays["length"][0])

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at ``positions``, using one chunk and one rank lookup per id and level."""
        positions = np.asarray(positions, np.int64)
        if np.any((positions < 0) | (positions >= len(self))):
            raise IndexError("position out of range")
        ids = np.zeros(len(positions), np.uint32)
        pending = np.arange(len(positions))
        shift = 0
        for level, width in enumerate(self.widths):
            ids[pending] |= self._chunks(level, positions) << shift
            if level < len(self.widths) - 1:
                bitmap = self._arrays[f"marks{level}"].view(np.uint8)
                has_next = (bitmap[positions >> 3] >> (positions & 7) & 1).astype(bool)
                pending = pending[has_next]
                positions = self._rank(level, positions[has_next])
            shift += width
        return ids

    def stretch(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """Return the ids in ``[start, stop)``. Their chunks are contiguous on every level."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError("stretch out of range")
        ids = self._chunks(level, np.arange(start, stop))
        if level < len(self.widths) - 1:
            bitmap = self._arrays[f"marks{level}"].view(np.uint8)[
                start >> 3 : (stop >> 3) + 1
            ]
            has_next = np.unpackbits(bitmap, bitorder="little")[start & 7 :][: len(ids)]
            high_bits = self.stretch(
                *self._rank(level, np.array([start, stop])), level + 1
            )
            ids[np.flatnonzero(has_next.view(bool))] |= high_bits << self.widths[level]
        return ids

    def _chunks(self, level: int, positions: np.ndarray) -> np.ndarray:
        packed = self._arrays[f"chunks{level}"]
        width = self.widths[level]
        words = np.ndarray(len(packed) - 7, "<i8", packed, strides=1)
        bit_offsets = positions * width
        return (words[bit_offsets >> 3] >> (bit_offsets & 7)).astype(np.uint32) & (
            (1 << width) - 1
        )

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each position."""
        word_indices = positions >> 6
        prefix_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return (
            self._arrays[f"coarse_ranks{level}"][word_indices // WORDS_PER_SUPERBLOCK]
            + self._arrays[f"fine_ranks{level}"][word_indices]
            + np.bitwise_count(
                self._arrays[f"marks{level}"][word_indices] & prefix_mask
            )
        )
