"""Words of texts as 64-bit hashes, computed for whole Arrow columns at once.

Words are runs of characters other than blanks (space, tab, line feed, vertical tab,
form feed, carriage return) with A-Z lower-cased. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_random = np.random.default_rng(20_011)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z as a-z
_STEP = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    h = hashes ^ (hashes >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The column in runs of rows: first row, UTF-8 bytes, and where each row starts and ends in them.

    A run holds at most ``max_bytes`` or a single row, which keeps temporary arrays small.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + max_bytes, side="right")) - 1)
        yield first, raw[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def word_hashes(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of consecutive texts, and each text's number of words.

    ``raw`` holds the texts' bytes and ``at`` their boundaries, as ``text_slices`` gives them.
    """
    inside = _IS_WORD[raw]
    if not inside.any():
        return np.empty(0, np.uint64), np.zeros(len(at) - 1, np.int64)
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < len(raw)]
    opens[edges] = inside[edges]
    where = np.flatnonzero(inside)
    starts = np.flatnonzero(opens[where])
    place = np.arange(len(where)) - np.repeat(starts, np.diff(np.append(starts, len(where))))
    powers = np.full(int(place.max()) + 1, _STEP, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    hashes = mix(np.add.reduceat(_BYTE[raw[where]] * powers[place], starts))
    counts = np.diff(np.searchsorted(where[starts], at))
    return hashes, counts
