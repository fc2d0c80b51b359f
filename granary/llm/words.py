"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words, word hashes and hashes of word windows are
computed for a whole slice of an Arrow column without a Python loop over texts.
Hashes are polynomials over the ring of 64-bit integers with odd bases, so a
window's hash comes from two prefix sums whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at once. Arrays of eight bytes for each of them stay with a worker, so this decides over its memory.
SLICE_BYTES = 1 << 18
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over all output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``base`` and of its inverse, modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = 1 << n.bit_length()
        table = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, dtype=np.uint64)
            steps[0] = 1
            table.append(np.cumprod(steps, dtype=np.uint64))
        _powers[base] = (table[0], table[1])
    ups, downs = _powers[base]
    return ups[:n], downs[:n]


def range_hashes(values: np.ndarray, begins: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of each range of ``values``; equal sequences get equal hashes wherever they lie."""
    ups, downs = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * ups[:-1], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * downs[begins])


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text; a longer text is a range of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


class Texts:
    """The words of a slice of texts; a null text has none.

    ``offsets`` holds the byte range of each text in ``data``; ``begins`` and
    ``ends`` those of each word; ``first`` the number of words before each text.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
        self.offsets = at - at[0]
        self.data = LOWER[raw] if lower else raw
        n = len(raw)
        edge = np.zeros(n + 1, dtype=bool)
        edge[self.offsets] = True
        space = SPACES[raw]
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= space[:-1]
        after[:-1] |= space[1:]
        self.inside = ~space
        self.begins = np.flatnonzero(self.inside & before)
        self.ends = np.flatnonzero(self.inside & after) + 1
        self.first = np.searchsorted(self.begins, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self)), self.counts)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.concatenate(([0], np.cumsum(flags)))
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return range_hashes(BYTE_VALUES[self.data], self.begins, self.ends, BYTE_BASE)

    def windows(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every window of ``n`` words that lies within one text."""
        last = np.repeat(self.first[1:], self.counts)
        starts = np.flatnonzero(np.arange(len(hashes)) + n <= last)
        return starts, range_hashes(hashes, starts, starts + n, WORD_BASE)


def covered(size: int, starts: np.ndarray, n: int) -> np.ndarray:
    """Flags of the positions that lie in a window of length ``n`` at one of ``starts``."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + n, -1)
    return np.cumsum(steps[:-1]) > 0


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flags of the keys that occur more than once."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    flags = np.zeros(len(keys), dtype=bool)
    flags[order[1:][same]] = True
    flags[order[:-1][same]] = True
    return flags
