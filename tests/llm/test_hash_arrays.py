"""Short keys keep enough bits to tell close keys apart, and look-ups reach any number of ranges."""

from __future__ import annotations

import resource

import numpy as np

from granary.llm import hash_arrays
from granary.llm.hash_arrays import Gatherer, HashArrays, piece_schema, store


def test_close_short_keys_stay_apart(spark, tmp_path):
    columns, bits = {"n": "<u4"}, 6
    keys = np.uint64(0xABCDEF0123 << 24) + np.arange(0, 5 << 12, 1 << 12, dtype=np.uint64)
    stored = np.concatenate((keys[:4], keys[:1], np.array([7], np.uint64)))

    def gather(_):
        pieces = Gatherer("close", columns, bits, short=True)
        yield from pieces.add(stored, np.ones(len(stored)))
        yield from pieces.rest()

    def keep(kind, keys, sums):
        return {"keys": keys, "n": sums[0]}, {"size": len(keys)}

    pieces = spark.range(1).coalesce(1).mapInArrow(gather, piece_schema(columns))
    rows = store(pieces, columns, str(tmp_path), bits, keep, "size double", short=("close",)).collect()
    assert sum(r["size"] for r in rows) == 5
    found = HashArrays(str(tmp_path), "close", bits, ["n"]).find(np.concatenate((keys, np.array([7, 8 << 40], np.uint64))))[0]
    assert found.tolist() == [2, 1, 1, 1, 0, 1, 0]


def test_more_ranges_than_open_files(spark, tmp_path, monkeypatch):
    columns, bits = {"n": "<u4"}, 9
    keys = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)

    def gather(_):
        pieces = Gatherer("many", columns, bits)
        yield from pieces.add(keys, np.arange(1, len(keys) + 1))
        yield from pieces.rest()

    def keep(kind, keys, sums):
        return {"keys": keys, "n": sums[0]}, {"size": len(keys)}

    pieces = spark.range(1).coalesce(1).mapInArrow(gather, piece_schema(columns))
    assert store(pieces, columns, str(tmp_path), bits, keep, "size double").count() == len(keys)
    before = resource.getrlimit(resource.RLIMIT_NOFILE)
    resource.setrlimit(resource.RLIMIT_NOFILE, (256, before[1]))
    try:
        assert HashArrays(str(tmp_path), "many", bits, ["n"]).find(keys)[0].tolist() == list(range(1, len(keys) + 1))
        monkeypatch.setattr(hash_arrays, "MAPPED_RANGES", 100)
        few = HashArrays(str(tmp_path), "many", bits, ["n"])
        assert few.find(keys)[0].tolist() == list(range(1, len(keys) + 1)) and len(few.open) <= 100
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, before)
