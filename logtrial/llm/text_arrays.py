"""Whole texts as NumPy byte arrays: words, word hashes and window hashes.

Python tasks get Arrow batches.  ``blocks`` cuts a batch into runs of rows of
a few megabytes, so that memory stays bounded however many rows a batch has; a
single longer text is a block of its own.  All functions work on a whole block
at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(0, 1 << 64, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32
#: Bytes of words that end at ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x41, 0x5B), *range(0x80, 0x100)]] = True


class Block(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 1`` of a batch: their bytes end to end."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words of a block in order: byte ranges, row in the block and 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of about ``size`` bytes; a null text is empty."""
    wide = pa.large_binary() if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else pa.large_string()
    column = pc.fill_null(column.cast(wide), b"" if wide == pa.large_binary() else "")
    _, where, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Block(first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range, the same for the same bytes anywhere."""
    return mix((prefix[end] - prefix[start]) * powers(_INVERSE, len(prefix))[start] + (end - start).astype(np.uint64))


def window_hashes(prefix: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position where that many follow."""
    n = max(0, len(prefix) - length)
    return mix((prefix[length : length + n] - prefix[:n]) * powers(_INVERSE, len(prefix))[:n])


def words(block: Block, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of ``word_bytes`` within each text."""
    data = ASCII_LOWER[block.data] if lower else block.data
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = block.offsets[:-1]
    opens[edges] |= inside[edges]
    start = np.flatnonzero(opens)
    closes = ~inside
    closes[block.offsets] = True
    stops = np.flatnonzero(closes)
    end = stops[np.searchsorted(stops, start, "right")]
    row = np.searchsorted(block.offsets, start, "right") - 1
    return Words(start, end, row, range_hashes(prefix_hashes(data), start, end))


def shingle_hashes(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words within one text."""
    n = max(0, len(found.hash) - size + 1)
    whole = np.flatnonzero(found.row[:n] == found.row[size - 1 : size - 1 + n]) if n else np.zeros(0, np.int64)
    h = np.full(len(whole), size, np.uint64)
    for i in range(size):
        h = h * np.uint64(_BASE) + found.hash[whole + i]
    return whole, mix(h)


def row_keys(row: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each pair of a row and a hash; the same pair has the same key."""
    return values + row.astype(np.uint64) * np.uint64(_BASE)


def covered(first: np.ndarray, last: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in any range from ``first`` to ``last`` (exclusive)."""
    steps = np.bincount(first, minlength=n + 1)[: n + 1] - np.bincount(last, minlength=n + 1)[: n + 1]
    return np.cumsum(steps)[:n] > 0


def repeats(row: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur again in their row, and which occurred there before."""
    key = mix(row_keys(row, values))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    again, before = np.zeros(len(key), bool), np.zeros(len(key), bool)
    before[order[1:]] = same
    again[order[:-1]] = same
    return again | before, before


def runs(marked: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last (exclusive) place of each run of marked places within one row."""
    if not len(marked):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.concatenate([[True], row[1:] != row[:-1]])
    before = np.concatenate([[False], marked[:-1]]) & ~new
    after = np.concatenate([marked[1:] & ~new[1:], [False]])
    return np.flatnonzero(marked & ~before), np.flatnonzero(marked & ~after) + 1


def lists(values: pa.Array, row: np.ndarray, rows: int) -> pa.Array:
    """Values in order of their row as one list for each row."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), values)
