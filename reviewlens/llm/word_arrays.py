"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at one time, so that 8-byte arrays over its bytes stay small.
SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(7)
_BYTE_CODE = _rng.integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)

#: Bytes of words when ASCII white space separates them.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of digits, ASCII letters and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Maps A-Z to a-z and leaves other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    factors = np.full(max(n, 1), base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)[:n]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of its first text, bytes, offsets of its texts) for runs of about SLICE_BYTES; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class Words:
    """Words of a run of texts: where each starts and ends in ``data``, and which words each text has.

    The words of text ``i`` are those from ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE):
        self.data = data
        self.inside = word_bytes[data]
        border = np.zeros(len(data) + 1, dtype=bool)
        border[offsets] = True
        begins, ends = self.inside.copy(), self.inside.copy()
        begins[1:] &= ~self.inside[:-1] | border[1:-1]
        ends[:-1] &= ~self.inside[1:] | border[1:-1]
        self.starts = np.flatnonzero(begins)
        self.stops = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self):
            return np.zeros(0, dtype=np.uint64)
        lengths = self.stops - self.starts
        at = np.cumsum(lengths) - lengths
        codes = _BYTE_CODE[self.data[self.inside]]
        codes *= powers(_BASE, int(lengths.max()))[np.arange(len(codes)) - np.repeat(at, lengths)]
        return mix(np.add.reduceat(codes, at))

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def runs_hash(hashes: np.ndarray, n: int, base: int) -> np.ndarray:
    """Hash of every ``n`` consecutive values; ``base`` (odd) picks the hash function."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    up = powers(np.uint64(base), len(hashes))
    down = powers(np.uint64(pow(base, -1, 1 << 64)), len(hashes))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * up, dtype=np.uint64)])
    return mix((sums[n:] - sums[:-n]) * down[: len(hashes) - n + 1])
