"""Near-duplicate documents by an inverted join of MinHash signatures.

A document is the set of its word shingles. Its signature has one smallest hash per
coordinate, and every pair of coordinate and value is a posting list of documents.
Two documents of the wanted similarity agree in a known number of coordinates but for
one chance in ten million. So they also meet in one of the first few entries of both
signatures, rarest values first: only this prefix is posted, and lists of values that
half the corpus shares are skipped. Candidates whose signatures agree often enough
are confirmed on their full shingle sets.

Documents with equal sets are one node. In every list all members are first compared
with one of them, which settles groups of copies of any size. What is then still in
different components is listed by the rarest shingles of its full sets: similar sets
share one of the first few, so no link is lost and unlike copies of one text don't meet.

Null and empty texts have no shingles and are linked with nothing; a text with fewer
words than a shingle is one shingle. Of a group the document with the smallest doc_id
stays. Repeated rows get equal results; a row without doc_id is a copy of others or alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.hash_arrays import Gatherer, HashArrays, bits_for, mounted, piece_schema, store
from granary.llm.tables import saved, sent
from granary.llm.words import WORD_BASE, Texts, mix, range_hashes, slices
from granary.operators.components import connected
from granary.session import run_folder

SHINGLE_WORDS = 5
#: Least similarity of linked documents, in percent.
SIMILARITY = 80
COORDINATES = 64
MISSED = 1e-7
COUNT = {"n": "<u4"}
#: Sizes that differ by less than this factor share a band.
BAND = 1.05
_FACTORS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def least_matches(coordinates: int = COORDINATES, percent: int = SIMILARITY, missed: float = MISSED) -> int:
    """Coordinates in which documents of this similarity agree at least, but for a chance of ``missed``."""
    p, below = percent / 100, 0.0
    for n in range(coordinates + 1):
        below += comb(coordinates, n) * p**n * (1 - p) ** (coordinates - n)
        if below > missed:
            return max(1, n)
    return coordinates


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles as hashes in the order of their texts, and where each text's begin."""
    t = Texts(texts, lower=True)
    hashes = t.hashes()
    starts, keys = t.windows(hashes, words)
    short = np.flatnonzero((t.counts > 0) & (t.counts < words))
    keys = np.concatenate((keys, range_hashes(hashes, t.first[short], t.first[short + 1], WORD_BASE)))
    owner = np.concatenate((t.owner[starts], short)).astype(np.uint32)
    order = np.argsort(keys)
    order = order[np.argsort(owner[order], kind="stable")]
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], np.searchsorted(owner[new], np.arange(len(t) + 1))


def signatures(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The smallest hash under each coordinate, for texts with shingles."""
    starts = first[:-1][np.diff(first) > 0]
    folded = (keys >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), COORDINATES), dtype=np.uint32)
    for c in range(COORDINATES if len(starts) else 0):
        values = folded * _FACTORS[2 * c]
        values ^= values >> np.uint32(15)
        values *= _FACTORS[2 * c + 1]
        out[:, c] = np.minimum.reduceat(values, starts)
    return out


def _sketch(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, number of shingles, two checksums of the set and signature of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                keys, first = shingles(part.column(1), words)
                sizes = np.diff(first)
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(keys + np.uint64(k))))) for k in (1, 2)]
                found = iter(signatures(keys, first))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), *[pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums],
                     pa.array([next(found).tobytes() if n else None for n in sizes], pa.binary())],
                    ["doc_id", "n_shingles", "sum1", "sum2", "signature"])

    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, sum1 long, sum2 long, signature binary")


def _entries(signature: np.ndarray) -> np.ndarray:
    """One key for each coordinate and value."""
    return mix(signature.astype(np.uint64) | (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)))


def _shared(kind: str, keys: np.ndarray, sums: list[np.ndarray]):
    """Keeps the keys that more than one node has."""
    often = sums[0] > 1
    return {"keys": keys[often], "n": sums[0][often]}, {"size": often.sum()}


def _post(nodes: DataFrame, folder: str, matches: int) -> DataFrame:
    """The prefix of every node's signature, rarest entries first, without those that no other node has."""
    bits = bits_for(nodes.count() * COORDINATES * 12)
    rows = nodes.select("node", "n_shingles", "signature")

    def entries(batch: pa.RecordBatch) -> np.ndarray:
        packed = b"".join(s.as_py() for s in batch.column("signature"))
        return _entries(np.frombuffer(packed, np.uint32).reshape(-1, COORDINATES))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Gatherer("entry", COUNT, bits, short=True)
        for batch in batches:
            keys = entries(batch).ravel()
            yield from found.add(keys, np.ones(len(keys)))
        yield from found.rest()

    store(rows.mapInArrow(count, piece_schema(COUNT)), COUNT, folder, bits, _shared, "size double", short=("entry",)).collect()

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = HashArrays(folder, "entry", bits, ["n"])
        for batch in batches:
            keys = entries(batch)
            lengths = index.find(keys.ravel())[0].reshape(keys.shape)
            typical = lengths.sum(axis=1)
            order = np.lexsort((keys, lengths), axis=1)[:, :COORDINATES - matches + 1]
            lengths, keys = np.take_along_axis(lengths, order, 1), np.take_along_axis(keys, order, 1)
            row, column = np.nonzero(lengths)
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[row, column].view(np.int64)), batch.column(0).take(at), batch.column(1).take(at), pa.array(typical[row])],
                ["entry", "node", "n_shingles", "typical"])

    key = nodes.schema["node"].dataType.simpleString()
    return rows.mapInArrow(post, f"entry long, node {key}, n_shingles long, typical double")


def _likely(pairs: DataFrame, nodes: DataFrame, matches: int) -> DataFrame:
    """The pairs (a, b) whose signatures agree often enough."""
    key = nodes.schema["node"].dataType.simpleString()

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(s.as_py() for s in batch.column(c)), np.uint32).reshape(-1, COORDINATES) for c in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((one == two).sum(axis=1) >= matches))

    return _with_both(pairs.distinct(), nodes, "signature").mapInArrow(agree, f"a {key}, b {key}")


def _with_both(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """``pairs`` with the ``value`` that ``table`` holds for either node."""
    one, two = (table.select(F.col("node").alias(c), F.col(value).alias(f"{value}_{c}")) for c in ("a", "b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", f"{value}_a", f"{value}_b")


def _full_sets(docs: DataFrame, involved: DataFrame, words: int) -> DataFrame:
    """The sorted shingle hashes of the documents named in ``involved`` (``node``)."""
    key = docs.schema["doc_id"].dataType.simpleString()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                keys, first = shingles(part.column(1), words)
                packed = [keys[x:y].tobytes() for x, y in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())], ["node", "shingles"])

    texts = docs.select("doc_id", docs["text"].cast("string").alias("text")) \
        .join(sent(involved.withColumnRenamed("node", "_node")), F.col("doc_id") == F.col("_node")).select("doc_id", "text")
    return texts.mapInArrow(sets, f"node {key}, shingles binary").dropDuplicates(["node"])


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    key = sets.schema["node"].dataType.simpleString()

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                one, two = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                common = len(np.intersect1d(one, two, assume_unique=True))
                found.append(100 * common >= percent * (len(one) + len(two) - common))
            yield batch.select([0, 1]).filter(pa.array(found, pa.bool_()))

    return _with_both(pairs, sets, "shingles").mapInArrow(similar, f"a {key}, b {key}")


def least_common(one: int, two: int, percent: int) -> int:
    """Shingles that sets of these sizes have in common at least if they are similar enough."""
    return -(-percent * (one + two) // (100 + percent))


def _band(size: int) -> int:
    return int(log(size) / log(BAND))


def _places(size: int, percent: int) -> Iterator[tuple[bool, int, int]]:
    """Where a set is listed: as the larger one of a pair or not, the smaller one's band, and the last place to list.

    Two sets with so many common shingles meet within the first places of both,
    whatever order all sets are in. The closer their sizes, the fewer places it takes.
    """
    yield False, _band(size), size - least_common(size, size, percent)
    least = max(1, -(-percent * size // 100))
    for band in range(_band(least), _band(size) + 1):
        yield True, band, size - least_common(max(least, int(BAND**band)), size, percent)


def _list_shingles(sets: DataFrame, folder: str, percent: int) -> DataFrame:
    """The first shingles of every set, rarest ones first, without those that no other set has."""
    bits = bits_for(sets.agg(F.sum(F.octet_length("shingles"))).first()[0] or 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Gatherer("shingle", COUNT, bits, short=True)
        for batch in batches:
            for one in batch.column(0):
                keys = np.frombuffer(one.as_py(), np.uint64)
                yield from found.add(keys, np.ones(len(keys)))
        yield from found.rest()

    store(sets.select("shingles").mapInArrow(count, piece_schema(COUNT)), COUNT, folder, bits, _shared, "size double", short=("shingle",)).collect()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = HashArrays(folder, "shingle", bits, ["n"])
        for batch in batches:
            rows, sizes, places, larger, entries = [], [], [], [], []
            for i, packed in enumerate(batch.column(1)):
                keys = np.frombuffer(packed.as_py(), np.uint64)
                times = index.find(keys)[0]
                keys, own = keys[np.lexsort((keys, times))], int((times == 0).sum())
                for large, band, last in _places(len(keys), percent):
                    found = mix(keys[own:last + 1] + np.uint64(band))
                    entries.append(found.view(np.int64))
                    places.append(np.arange(own, own + len(found)))
                    for column, value in ((rows, i), (sizes, len(keys)), (larger, large)):
                        column.append(np.full(len(found), value))
            if rows:
                at, size, place, large, entry = map(np.concatenate, (rows, sizes, places, larger, entries))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(entry), batch.column(0).take(pa.array(at)), pa.array(size), pa.array(place), pa.array(large, pa.bool_())],
                    ["entry", "node", "size", "place", "larger"])

    return sets.select("node", "shingles").mapInArrow(
        listed, f"entry long, node {sets.schema['node'].dataType.simpleString()}, size long, place long, larger boolean")


def _meetings(listed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that meet early enough in a list for their sizes.

    Members of a list's largest component are not compared with each other, so a
    group of copies that fills a list costs no more than its members.
    """
    parts = listed.groupBy("entry", "component").agg(F.count(F.lit(1)).alias("n"))
    lists = parts.groupBy("entry").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("parts"))
    open_ = listed.join(lists.where("parts > 1"), "entry").withColumn("outside", F.col("component") != F.col("main"))
    small, large = open_.where("NOT larger").alias("x"), open_.where("larger").alias("y")
    # Neither set may have lost more shingles before this place than the pair can spare.
    common = F.expr(f"ceil({percent} * (x.size + y.size) / {100 + percent})")
    meet = (F.col("x.entry") == F.col("y.entry")) & (F.col("x.component") != F.col("y.component")) & (F.col("x.size") <= F.col("y.size")) \
        & (F.col("x.place") <= F.col("x.size") - common) & (F.col("y.place") <= F.col("y.size") - common)
    pairs = [one.join(two, meet).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
             for one, two in ((small.where("outside"), large), (small.where("NOT outside"), large.where("outside")))]
    return pairs[0].unionByName(pairs[1])


def find_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and whether the document stays."""
    folder = run_folder(docs.sparkSession, "near-dedup")
    matches = least_matches(percent=percent)
    rows = saved(_sketch(docs, words), f"{folder}/rows")
    same = ["n_shingles", "sum1", "sum2"]
    nodes = saved(rows.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature")), f"{folder}/nodes")
    posts = saved(_post(nodes.where("node IS NOT NULL"), mounted(f"{folder}/entries"), matches), f"{folder}/posts")

    # The member whose signature is most widely shared is the likeliest to be what the others were copied from.
    leader = posts.groupBy("entry").agg(F.max_by("node", F.struct("typical", "node")).alias("b"))
    stars = posts.join(leader, "entry").where("node <> b").select(F.col("node").alias("a"), "b")
    likely = saved(_likely(stars, nodes, matches), f"{folder}/likely")
    sets = saved(_full_sets(docs, likely.select(F.explode(F.array("a", "b")).alias("node")).distinct(), words), f"{folder}/sets")
    links = saved(_similar(likely, sets, percent), f"{folder}/links")
    groups = connected(links, f"{folder}/groups")

    # Members of one list in different components have only been compared with its leader. They are
    # listed anew by their rarest shingles, where those that could still be linked meet.
    placed = saved(posts.join(groups, "node", "left").select("entry", "node", F.coalesce("component", "node").alias("component")), f"{folder}/placed")
    mixed = placed.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    open_ = saved(placed.join(mixed, "entry", "left_semi").select("node", "component").distinct(), f"{folder}/open")
    sets = saved(_full_sets(docs, open_.select("node"), words), f"{folder}/open-sets")
    listed = saved(_list_shingles(sets, mounted(f"{folder}/shingles"), percent).join(open_, "node"), f"{folder}/listed")
    apart = saved(_meetings(listed, percent).distinct(), f"{folder}/apart")
    more = saved(_similar(_likely(apart, nodes, matches), sets, percent), f"{folder}/more-links")
    if not more.isEmpty():
        groups = connected(links.unionByName(more), f"{folder}/all-groups")

    reached = nodes.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("_component"))
    return rows.select("doc_id", *same).join(reached, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("_component", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("_component", "doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    gone = find_near_duplicates(docs, words, percent).where(~F.col("kept")).select(F.col("doc_id").alias("gone")).distinct()
    gone = saved(gone, f"{run_folder(docs.sparkSession, 'near-dedup')}/gone")
    return docs.join(sent(gone), docs["doc_id"] == gone["gone"], "left_anti")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to, by shingles of four words."""
    return find_near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), words=4)
