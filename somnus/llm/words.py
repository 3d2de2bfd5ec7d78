"""Word positions and word hashes of whole text columns, computed with numpy.

Words are runs of bytes other than ASCII white space (0x20 and 0x09-0x0D) or the
separators asked for, so they never split a UTF-8 character. Texts are read straight from the Arrow
buffers; a null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in blocks of about so many bytes, so memory doesn't grow with a batch.
BLOCK_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES_AZ = _VALUES.copy()
_VALUES_AZ[65:91] = _VALUES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64; the longest table so far is kept."""
    if base not in _powers or len(_powers[base]) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a block of rows: byte span within the block's data, row
    within the block, and hash (A-Z and a-z alike unless asked otherwise)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    _prefix: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each span, the same wherever the span lies."""
        h = (self._prefix[end] - self._prefix[start]) * _power_table(_INVERSE, len(self._prefix))[start]
        return mix(h + (end - start).astype(np.uint64))

    def row_bounds(self) -> np.ndarray:
        """Index of each row's first word, with the number of words at the end."""
        return np.searchsorted(self.row, np.arange(self.n_rows + 1))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets; nulls are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def word_blocks(column: pa.Array, fold_case: bool = True, separators: np.ndarray = _SPACE) -> Iterator[Words]:
    """The column's words, in blocks of whole rows. ``separators`` tells for each of
    the 256 bytes whether it stands between words."""
    data, offsets = text_buffers(column)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, row + 1), len(column))
        yield _block(row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row], fold_case, separators)
        row = last


def _block(first_row: int, data: np.ndarray, offsets: np.ndarray, fold_case: bool, separators: np.ndarray) -> Words:
    n = len(data)
    edge = np.ones(n + 1, bool)
    edge[1:n] = False
    edge[offsets] = True
    gap = np.ones(n + 2, bool)
    gap[1:n + 1] = separators[data]
    inside = ~gap[1:n + 1]
    start = np.flatnonzero(inside & (gap[:n] | edge[:n]))
    end = np.flatnonzero(inside & (gap[2:] | edge[1:])) + 1
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum((_VALUES_AZ if fold_case else _VALUES)[data] * _power_table(_BASE, n), out=prefix[1:])
    row = np.searchsorted(offsets, start, "right") - 1
    block = Words(first_row, data, offsets, start, end, row, np.zeros(0, np.uint64), prefix)
    block.hash = block.span_hash(start, end)
    return block


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words; a row with fewer words gives
    its whole sequence as one, a row without words none."""
    h, row, n = words.hash, words.row, len(words.hash)
    m = max(n - size + 1, 0)
    total = np.zeros(m, np.uint64)
    for i in range(size):
        total = mix(total + h[i:i + m] + np.uint64(i + 1))
    whole = row[:m] == row[size - 1:size - 1 + m]
    rows, hashes = row[:m][whole], total[whole]
    bounds = words.row_bounds()
    count = np.diff(bounds)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        extra = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            has = count[short] > i
            extra[has] = mix(extra[has] + h[bounds[short[has]] + i] + np.uint64(i + 1))
        extra = mix(extra + count[short].astype(np.uint64))
        rows, hashes = np.concatenate([rows, short]), np.concatenate([hashes, extra])
    return rows, hashes
