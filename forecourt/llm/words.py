"""Words of many texts at once, as positions and hashes over one array of bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Nothing here makes a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_STEP = 0x5851F42D4C957F2D
_BYTE_VALUES = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; equal numbers stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _STEP, np.uint64), np.full(n, pow(_STEP, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Sums:
    """Hashes of any stretch of a sequence of 64-bit numbers, from running sums."""

    def __init__(self, values: np.ndarray):
        up, self.down = _powers(1 << max(16, int(len(values)).bit_length()))
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=self.total[1:])

    def over(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self.total[end] - self.total[start]) * self.down[start]
        return mix(found + (end - start).astype(np.uint64))


class Words:
    """Byte positions of all words of a column of texts, and each text's share of them.

    ``blank`` says for each byte value whether it separates words.
    """

    def __init__(self, column: pa.Array, blank: np.ndarray = _BLANK):
        if column.null_count:
            column = pc.fill_null(column, "")
        kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
        offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:][:len(column) + 1]
        data = column.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
        self.offsets = offsets.astype(np.int64) - int(offsets[0])
        word = ~blank[self.data]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        edges = self.offsets[self.offsets < len(word)]
        first[edges] = word[edges]
        edges = self.offsets[self.offsets > 0] - 1
        last[edges] = word[edges]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        #: Words of text i are those from bounds[i] to bounds[i + 1].
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        return Sums(_BYTE_VALUES[self.data]).over(self.starts, self.ends)


def small_parts(batch: pa.RecordBatch, column: str = "text",
                most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts hold about so many bytes; a longer text is one by itself."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    share = np.cumsum(sizes) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(batch)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
