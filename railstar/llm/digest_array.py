"""A read-only string map backed by a sorted array of 64-bit digests in a memory-mapped file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import xxhash

from railstar.llm.array_files import mmap_arrays, write_arrays


def digests(keys: Sequence[bytes]) -> np.ndarray:
    """Return the xxHash64 of each key."""
    return np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))


def write_digest_array(path: str, entries: Mapping[str, str]) -> None:
    """Write the sorted key digests, with the full keys and their values in the same order."""
    pairs = [(key.encode(), value.encode()) for key, value in sorted(entries.items())]
    key_digests = digests([key for key, _ in pairs])
    order = np.argsort(key_digests, kind="stable")
    strings = [string for entry_idx in order for string in pairs[entry_idx]]
    arrays = {
        "digests": key_digests[order],
        "borders": np.cumsum([0, *map(len, strings)], dtype="<i8"),
        "strings": np.frombuffer(b"".join(strings), np.uint8),
    }
    write_arrays(path, arrays)


class DigestArray:
    """Digest file reader. Workers on a host share its pages, and digest misses read no strings."""

    def __init__(self, path: str) -> None:
        arrays = mmap_arrays(path)
        self._digests = arrays["digests"]
        self._borders = arrays["borders"]
        self._strings = memoryview(arrays["strings"])

    def find(self, keys: Sequence[str]) -> dict[str, str]:
        """Look up ``keys`` and return the entries that exist.

        Two vectorised binary searches locate all keys. Each digest match is then checked against
        the full key, so hash collisions cause neither false positives nor false negatives.
        """
        encoded_keys = [key.encode() for key in keys]
        key_digests = digests(encoded_keys)
        starts, stops = (
            self._digests.searchsorted(key_digests, side) for side in ("left", "right")
        )
        return {
            keys[key_idx]: str(self._string(2 * entry_idx + 1), "utf-8")
            for key_idx in np.flatnonzero(starts < stops)
            for entry_idx in range(starts[key_idx], stops[key_idx])
            if self._string(2 * entry_idx) == encoded_keys[key_idx]
        }

    def _string(self, number: int) -> memoryview:
        return self._strings[self._borders[number] : self._borders[number + 1]]
