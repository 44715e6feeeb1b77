"""Word shingles of whole texts as 64-bit hashes.

Works on the UTF-8 bytes of an Arrow column, so a batch is hashed by a few
numpy calls. A word is a run of bytes other than space and the control
characters 9 to 13; the letters A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (a fixed bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null is an empty string."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), at


def _word_hashes(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word; words also end at ``breaks``."""
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cut = breaks[breaks < len(data)]
    first[cut] = inside[cut]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    lengths = np.flatnonzero(last) - starts + 1
    hashes = np.zeros(len(starts), np.uint64)
    left, k = np.arange(len(starts)), 0
    while len(left):  # the k-th byte of every word that has one
        hashes[left] = hashes[left] * _STEP + _BYTE_CODE[data[starts[left] + k]]
        k += 1
        left = left[lengths[left] > k]
    return mix(hashes), starts


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def shingle_runs(column: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """The shingle hashes of every text in the order of its words, in row order.

    A text with fewer words than a shingle has its whole word sequence as one
    shingle; a text without words, or a null, has none.
    """
    data, at = string_buffers(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, "right")) - 1)
        begin = at[row]
        hashes, starts = _word_hashes(data[begin:at[end]], at[row:end + 1] - begin)
        bound = np.searchsorted(starts, at[row:end + 1] - begin)
        rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            rolled = rolled * _STEP + hashes[k:k + len(rolled)]
        rolled = mix(rolled)
        for a, b in zip(bound[:-1].tolist(), bound[1:].tolist(), strict=True):
            if b - a >= words:
                yield rolled[a:b - words + 1]
            elif b > a:
                whole = np.full(1, b - a, np.uint64)
                for k in range(a, b):
                    whole = whole * _STEP + hashes[k:k + 1]
                yield mix(whole + np.uint64(1))
            else:
                yield np.zeros(0, np.uint64)
        row = end


def shingle_sets(column: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, in row order."""
    return map(distinct, shingle_runs(column, words))
