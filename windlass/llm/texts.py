"""Many texts as one flat byte array: words and shingles as 64-bit hashes.

Texts reach Python as Arrow string columns, whose bytes lie end to end in one
buffer. Words are hashed from running sums over that buffer, so no text is
ever split into Python strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048
#: Running sums tell spans of fewer bytes apart; longer ones are hashed one by one.
LONG_SPAN = 512

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_ODD = np.random.default_rng(20).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

_ALL = np.arange(256)
LOWER_ASCII = np.where((_ALL >= 65) & (_ALL <= 90), _ALL + 32, _ALL).astype(np.uint8)
#: Words end at ASCII white space only.
SPACED = ~np.isin(_ALL, [32, 9, 10, 11, 12, 13])
#: Words are letters and digits; bytes from 128 on belong to letters outside ASCII.
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def up(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return up(_BASE), up(_BASE_INVERSE)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    flat_bytes = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat_bytes[at[0]:at[-1]], at - at[0]


def slices(offsets: np.ndarray, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_rows`` rows and, but for one long row, ``max_bytes`` bytes."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(end, start + 1), start + max_rows, rows)
        yield start, end
        start = end


def ranges(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions begin[i] .. begin[i] + length[i] - 1 of every i, end to end."""
    return np.repeat(begin - (np.cumsum(length) - length), length) + np.arange(length.sum())


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each span of bytes; equal bytes have equal hashes wherever they stand."""
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    for i in np.flatnonzero(ends - starts >= LONG_SPAN).tolist():
        hashes[i] = int.from_bytes(hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest(), "little")
    return hashes


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends, in text order; no word crosses rows."""
    inside = is_word[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (first[:-1] | ~before))
    return starts, np.flatnonzero(inside & (first[1:] | ~after)) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word between white space, in text order, and the row of each; A-Z count as a-z."""
    starts, ends = word_spans(data, offsets)
    return span_hashes(LOWER_ASCII[data], starts, ends), np.searchsorted(offsets, starts, "right") - 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct ``size``-word shingles as sorted hashes, end to end, and their offsets.

    A row with fewer words has its whole word sequence as its one shingle; a
    row without words has none.
    """
    rows = len(offsets) - 1
    hashes, row = words(data, offsets)
    count = np.bincount(row, minlength=rows)
    begin = np.concatenate([[0], np.cumsum(count)])
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        total += padded[k:k + len(hashes)] * _ODD[k]
    whole = np.arange(len(hashes)) + size <= begin[row + 1]
    for n in range(1, size):
        at = begin[:-1][count == n]
        total[at] = np.uint64(n) + sum(padded[at + k] * _ODD[k] for k in range(n))
        whole[at] = True
    kept, kept_row = mixed(total[whole]), row[whole]
    edge = np.searchsorted(kept_row, np.arange(rows + 1))
    sets = [np.unique(kept[a:b]) for a, b in zip(edge[:-1], edge[1:])]
    sizes = [len(s) for s in sets]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
