"""Word shingles and SuperMinHash signatures (Ertl, 2017) for a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

SLOTS = 256
ELEMENTS_PER_STEP = 1 << 15

# A signature value is a rank followed by a random fraction of this many bits.
FRACTION_BITS = 40


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def _odd_constants(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def compute_shingle_sets(texts: list[str], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A text with fewer words produces one
    shingle, and a text with no words produces none.
    """
    weights, sets = _odd_constants(shingle_size), []
    for text in texts:
        words = text.encode().lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if words:
            hashes = np.sort(np.correlate(hashes, weights[: len(words)]))
            hashes = hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
        sets.append(hashes)
    return sets


def compute_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Compute a SuperMinHash signature of ``SLOTS`` values for each set.

    The probability that two signatures match in a slot equals the sets' Jaccard similarity.
    Each element generates its own permutation of the slots and gives the slot at rank j a candidate
    value of j plus a random fraction; each slot keeps the minimum. An element thus has a low value
    in only one slot, which gives the estimate lower variance than independent hashes would.
    """
    # Process sets of similar size together, since they terminate at similar ranks.
    by_size = sorted(range(len(sets)), key=lambda row: len(sets[row]))
    elements = np.concatenate([sets[row] for row in by_size])
    set_ids = np.repeat(np.arange(len(sets)), [len(sets[row]) for row in by_size])
    values = np.full((len(sets), SLOTS), SLOTS << FRACTION_BITS, np.uint64)
    for start in range(0, len(elements), ELEMENTS_PER_STEP):
        chunk = slice(start, start + ELEMENTS_PER_STEP)
        first, last = set_ids[chunk][[0, -1]]
        _update_signature_slots(
            elements[chunk], set_ids[chunk] - first, values[first : last + 1]
        )
    return values[np.argsort(by_size)]


def _update_signature_slots(
    elements: np.ndarray, set_ids: np.ndarray, values: np.ndarray
) -> None:
    """Advance all Fisher-Yates shuffles rank by rank, stopping a set once no slot can decrease."""
    permutations = np.tile(np.arange(SLOTS, dtype=np.uint8), len(elements))
    cursors = np.arange(len(elements)) * SLOTS
    for rank, seed in enumerate(_odd_constants(SLOTS)):
        hashes = mix64(elements + seed)
        swap_offsets = (hashes >> FRACTION_BITS) * (SLOTS - rank) >> (
            64 - FRACTION_BITS
        )
        swap_indices = cursors + swap_offsets.view(np.int64)
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[cursors]
        candidates = hashes & ((1 << FRACTION_BITS) - 1) | (rank << FRACTION_BITS)
        np.minimum.at(values.reshape(-1), set_ids * SLOTS + slots, candidates)

        cursors += 1
        active_sets = values.max(axis=1) >> FRACTION_BITS > rank
        if not active_sets.all():
            is_active = active_sets[set_ids]
            elements = elements[is_active]
            set_ids = set_ids[is_active]
            cursors = cursors[is_active]
            if not len(elements):
                return


@dataclass(frozen=True)
class LshBanding:
    """LSH banding with ``rows`` slots per band. Sets that match in a band share a bucket."""

    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> LshBanding:
        """Return the strictest banding that meets the target ``miss_rate`` at ``threshold``."""
        candidates = map(cls, range(SLOTS, 0, -1))
        return next(
            (lsh for lsh in candidates if lsh.miss_rate(threshold) <= miss_rate), cls(1)
        )

    def miss_rate(self, similarity: float) -> float:
        """Return the false negative rate at ``similarity``, assuming independent slots."""
        return (1 - similarity**self.rows) ** (SLOTS // self.rows)

    def buckets(self, values: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket key per signature and band. Each band uses distinct weights."""
        used_slots = SLOTS - SLOTS % self.rows
        weighted = mix64(values[:, :used_slots] * _odd_constants(used_slots))
        return weighted.reshape(len(values), -1, self.rows).sum(axis=2).view(np.int64)
