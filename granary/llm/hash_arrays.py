"""Corpus-wide counts as sorted arrays of hashes that workers map into memory.

Tasks combine the 64-bit keys they meet and hand them on in packed pieces, one
row for each range of keys. Spark brings the pieces of a range together; one task
adds them up and writes the range's sorted arrays to the shared folder. Any task
can then look keys up without holding the arrays in its own memory: pages are read
as needed and shared between the workers of a machine.

The shared folder must be mounted on all machines. The number of ranges follows
the size of the corpus, so each one stays small. A range is one file, which is closed
once it is mapped, so a worker can use thousands of them. A file is written under another
name first, so a task that is repeated after a failure leaves the same arrays.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes for each range of keys, and keys that a task gathers before it combines them.
RANGE_BYTES = 8 << 20
GATHERED_KEYS = 2_000_000
LEAST_BITS = 6
#: Ranges that one task merges, one after the other, so that its input doesn't grow with the corpus.
RANGES_PER_TASK = 4
#: Ranges that a worker keeps mapped; Linux allows a process 65,530 mappings by default.
MAPPED_RANGES = 1 << 14


def mounted(folder: str) -> str:
    """The path under which all machines see the shared ``folder``."""
    at = urlparse(folder)
    if at.scheme not in ("", "file"):
        raise ValueError(f"{folder}: hash arrays are mapped into memory and need a mounted shared folder")
    return at.path


def bits_for(size: int) -> int:
    """How many leading bits of a key name its range, for keys from so many bytes."""
    return max(LEAST_BITS, int(size // RANGE_BYTES).bit_length())


def range_bits(texts: DataFrame) -> int:
    """How many leading bits of a key name its range, for a corpus of this size."""
    return bits_for(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)


def piece_schema(columns: dict[str, str]) -> str:
    return "kind string, range int, keys binary, " + ", ".join(f"{c} binary" for c in columns)


def combine(keys: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sorted distinct keys with the sums of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], [np.add.reduceat(v[order], first, dtype=np.float64 if v.dtype.kind == "f" else v.dtype).astype(v.dtype) if len(first) else v[:0] for v in values]


def short_keys(keys: np.ndarray, bits: int) -> np.ndarray:
    """The 48 bits of each key that follow those of its range."""
    return (keys << np.uint64(bits)) >> np.uint64(16)


def pack_short(keys: np.ndarray) -> np.ndarray:
    """Six bytes for each short key."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]


def unpack_short(packed: bytes) -> np.ndarray:
    rows = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    keys = np.zeros((len(rows), 8), np.uint8)
    keys[:, :6] = rows
    return keys.reshape(-1).view("<u8")


def find_short(tops: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each short key would be among those stored as 32 leading and 16 last bits, and whether it is there."""
    top, end = (keys >> np.uint64(16)).astype(np.uint32), keys.astype(np.uint16)
    at = np.minimum(np.searchsorted(tops, top), len(tops) - 1)
    found = (tops[at] == top) & (ends[at] == end)
    # Few keys share their leading bits; the one looked for may stand behind others.
    rest = np.flatnonzero((tops[at] == top) & ~found & (at < len(tops) - 1))
    while len(rest):
        at[rest] += 1
        same = tops[at[rest]] == top[rest]
        found[rest] = same & (ends[at[rest]] == end[rest])
        rest = rest[same & ~found[rest] & (at[rest] < len(tops) - 1)]
    return at, found


class Gatherer:
    """Collects keys and values of one kind and turns them into packed pieces.

    ``short`` keys go on with 48 bits after those of their range: a quarter less to
    store, and less than one wrong match in a hundred million look-ups.
    """

    def __init__(self, kind: str, columns: dict[str, str], bits: int, short: bool = False):
        self.kind, self.columns, self.bits, self.short = kind, columns, bits, short
        self.keys: list[np.ndarray] = []
        self.values: list[list[np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, *values: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.keys.append(keys)
        self.values.append([np.asarray(v, dtype=t) for v, t in zip(values, self.columns.values(), strict=True)])
        self.size += len(keys)
        if self.size >= GATHERED_KEYS:
            keys, values = self._combined()
            if 2 * len(keys) > GATHERED_KEYS:
                yield self._pieces(keys, values)
            else:
                self.keys, self.values, self.size = [keys], [values], len(keys)

    def _combined(self) -> tuple[np.ndarray, list[np.ndarray]]:
        keys, values = np.concatenate(self.keys), [np.concatenate(v) for v in zip(*self.values, strict=True)]
        self.keys, self.values, self.size = [], [], 0
        return combine(keys, values)

    def _pieces(self, keys: np.ndarray, values: list[np.ndarray]) -> pa.RecordBatch:
        ranges = (keys >> np.uint64(64 - self.bits)).astype(np.int32)
        at = np.flatnonzero(np.concatenate(([True], ranges[1:] != ranges[:-1])))
        cuts = [slice(a, b) for a, b in zip(at, np.append(at[1:], len(keys)), strict=True)]
        packed = pack_short(short_keys(keys, self.bits)) if self.short else keys
        return pa.RecordBatch.from_arrays(
            [pa.array([self.kind] * len(at)), pa.array(ranges[at], pa.int32()),
             *[pa.array([column[c].tobytes() for c in cuts], pa.binary()) for column in (packed, *values)]],
            ["kind", "range", "keys", *self.columns])

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            yield self._pieces(*self._combined())


def store(pieces: DataFrame, columns: dict[str, str], folder: str, bits: int,
          keep: Callable[[str, np.ndarray, list[np.ndarray]], tuple[dict[str, np.ndarray], dict[str, float]]],
          figures: str, short: tuple[str, ...] = ()) -> DataFrame:
    """Add up ``pieces`` and write each range's arrays to ``folder``.

    ``keep`` gets the kind, keys and sums of a range and returns the arrays to write
    and the ``figures`` (a schema of doubles) to report. ``short`` names the kinds
    gathered with short keys. Returns a row per range.
    """
    names = [f.split()[0] for f in figures.split(",")]

    def merge(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        kind, number = key
        keys, sums = combine(np.concatenate([unpack_short(x) if kind in short else np.frombuffer(x, np.uint64) for x in part["keys"]]),
                             [np.concatenate([np.frombuffer(x, t) for x in part[c]]).astype(float) for c, t in columns.items()])
        arrays, found = keep(kind, keys, sums)
        if kind in short:
            arrays |= {"keys": (arrays["keys"] >> np.uint64(16)).astype(np.uint32), "ends": arrays["keys"].astype(np.uint16)}
        os.makedirs(folder, exist_ok=True)
        stored = pa.RecordBatch.from_arrays([pa.array(a) for a in arrays.values()], list(arrays))
        draft = f"{folder}/.{uuid.uuid4().hex}.arrow"
        with pa.OSFile(draft, "wb") as file, pa.ipc.new_file(file, stored.schema) as out:
            out.write(stored)
        os.replace(draft, f"{folder}/{kind}-{number}.arrow")
        return pd.DataFrame({"kind": [kind], "range": [number], **{n: [float(found[n])] for n in names}})

    dealt = pieces.repartition(max(1, (1 << bits) // RANGES_PER_TASK), "kind", "range")
    return dealt.groupBy("kind", "range").applyInPandas(merge, f"kind string, range int, {figures}")


class HashArrays:
    """Look-ups in the arrays that ``store`` wrote, mapped into memory when first needed.

    Short keys are stored as 32-bit numbers and their ends, whole ones as 64-bit
    numbers, so the arrays themselves say how to search them.
    """

    def __init__(self, folder: str, kind: str, bits: int, columns: list[str]):
        self.folder, self.kind, self.bits, self.columns = folder, kind, bits, columns
        self.open: dict[int, dict[str, np.ndarray] | None] = {}

    def _range(self, number: int) -> dict[str, np.ndarray] | None:
        if number not in self.open:
            if len(self.open) >= MAPPED_RANGES:
                self.open.clear()
            path = f"{self.folder}/{self.kind}-{number}.arrow"
            self.open[number] = None
            if os.path.exists(path):
                # The arrays keep the mapping alive; the file itself needn't stay open.
                with pa.memory_map(path) as file:
                    stored = pa.ipc.open_file(file).get_batch(0)
                if stored.num_rows:
                    names = ["keys", *self.columns, *(["ends"] if "ends" in stored.schema.names else [])]
                    self.open[number] = {c: stored.column(c).to_numpy() for c in names}
        return self.open[number]

    def find(self, keys: np.ndarray) -> list[np.ndarray]:
        """The values of each key, 0 for a key that is not stored."""
        order = np.argsort(keys)
        ranked = keys[order]
        cuts = np.searchsorted(ranked >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1, dtype=np.uint64))
        out: list[np.ndarray] = [np.zeros(len(keys), np.float64) for _ in self.columns]
        for number in np.flatnonzero(np.diff(cuts)):
            arrays = self._range(int(number))
            if arrays is not None:
                a, b = cuts[number], cuts[number + 1]
                stored = arrays["keys"]
                if "ends" in arrays:
                    at, found = find_short(stored, arrays["ends"], short_keys(ranked[a:b], self.bits))
                else:
                    at = np.minimum(np.searchsorted(stored, ranked[a:b]), len(stored) - 1)
                    found = stored[at] == ranked[a:b]
                hit = np.flatnonzero(found)
                for values, name in zip(out, self.columns, strict=True):
                    values[order[a + hit]] = arrays[name][at[hit]]
        return out
