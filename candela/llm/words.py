"""Words of whole Arrow batches as arrays.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  All work on them is done with NumPy over the bytes
of many texts at once, so that no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 21
ODD = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, in place."""
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def letter_values(ignored: bytes = b"", fold_case: bool = False) -> np.ndarray:
    """A number for each byte; white space and ignored bytes have zero and do not count in a word."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(ODD))
    if fold_case:
        values[65:91] = values[97:123]
    values[np.frombuffer(SPACES + ignored, np.uint8)] = 0
    return values


@dataclass
class Words:
    """Words of a few texts: byte ranges in ``data``, a hash each, and the first word of each text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # one more than there are texts
    at: int  # place of the first text in the batch

    def __len__(self) -> int:
        return len(self.first) - 1


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2 ** 64."""
    base = ODD | 1
    up, down = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class WordReader:
    """Cuts texts into words; keeps its tables from batch to batch."""

    def __init__(self, values: np.ndarray | None = None):
        self.values = letter_values() if values is None else values
        self.space = np.zeros(256, bool)
        self.space[np.frombuffer(SPACES, np.uint8)] = True
        self.up, self.down = powers(CHUNK_BYTES)

    def read(self, texts: pa.Array) -> Iterator[Words]:
        """Words of a string column, a few texts at a time; null texts have none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
            yield self.words(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], at)
            at = to

    def words(self, data: np.ndarray, offsets: np.ndarray, at: int) -> Words:
        n = len(data)
        if n > len(self.up):
            self.up, self.down = powers(n)
        word = ~self.space[data]
        edge = np.zeros(n + 1, bool)
        edge[offsets] = True  # a text ends even where no white space does
        begins, ends = word.copy(), word.copy()
        if n:
            begins[1:] &= ~word[:-1] | edge[1:-1]
            ends[:-1] &= ~word[1:] | edge[1:-1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        h = np.empty(0, np.uint64)
        if len(start):
            h = mix(np.add.reduceat(self.values[data] * self.up[:n], start) * self.down[start])
        return Words(data, start, end, h, np.searchsorted(start, offsets), at)
