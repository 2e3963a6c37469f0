"""Vectorised words and word n-grams over Arrow text columns.

Tasks receive texts as Arrow batches.  These helpers read the UTF-8 buffer
of a batch with numpy, a bounded slice at a time, so hashing every word of a
corpus needs no Python loop over words and no copy of the whole batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 1 << 15

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_GRAM = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 bounds of its texts.
    Nulls are empty texts."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, bounds) of runs of at most ``SLICE_TEXTS`` whole texts
    and about ``most`` bytes; a longer text is a slice of its own."""
    data, bounds = utf8_buffer(column)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = int(np.searchsorted(bounds, bounds[row] + most, side="right")) - 1
        end = min(max(end, row + 1), row + SLICE_TEXTS, rows)
        yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def runs(marked: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of marked bytes; no run crosses a bound."""
    starts, ends = marked.copy(), marked.copy()
    starts[1:] &= ~marked[:-1]
    ends[:-1] &= ~marked[1:]
    filled = bounds[1:] > bounds[:-1]
    first, last = bounds[:-1][filled], bounds[1:][filled] - 1
    starts[first] = marked[first]
    ends[last] = marked[last]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def owners(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The text that each byte position belongs to."""
    return np.searchsorted(bounds, positions, side="right") - 1


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span, equal for equal bytes anywhere."""
    n = len(data)
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_MULTIPLIER, n)[:n],
              out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * _power_table(_INVERSE, n)[starts])


#: Bytes of words: ASCII letters and digits, and every byte of a non-ASCII character.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[0x80:] = True
for _first, _last in (("0", "9"), ("A", "Z"), ("a", "z")):
    WORD_BYTES[ord(_first):ord(_last) + 1] = True

#: ASCII capitals to small letters, other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and owning text of every word, and the n + 1 word bounds of the
    texts.  Case is ignored for ASCII letters."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    starts, ends = runs(WORD_BYTES[data], bounds)
    owner = owners(starts, bounds)
    return (span_hashes(LOWER[data], starts, ends), owner,
            np.searchsorted(starts, bounds).astype(np.int64))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words that begin at each word (fewer results than words)."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:size].copy()
    for i in range(1, n):
        out *= _GRAM
        out += hashes[i:i + size]
    return mix(out)
