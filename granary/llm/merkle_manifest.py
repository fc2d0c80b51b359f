"""A manifest of a dataset that proves every document and every later change to it.

Documents are leaves of hash trees, one tree for each group, ordered by doc_id.
Eight consecutive nodes become one until a single node, the group's root, remains;
the roots of all groups form a last tree in the same way. Trees are cut into aligned
blocks of a few levels that tasks build on their own; the tops of the blocks are the
leaves of the next, much smaller stage.

A tree never changes. A changed document makes a new version of it that copies the
document's ancestors and shares all other nodes: first within its block, then along
the levels that other tasks have built.

Null values have a mark of their own in a leaf. Repeated rows are leaves each, in the
order of their hashes. A null group comes first, and a null doc_id comes first within
its group. An empty table has no root and gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.llm.tables import saved, sent
from granary.operators.ranking import number_within_groups
from granary.session import run_folder

FANOUT = 8
#: Levels that one task builds at a time: a block of at most FANOUT ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 4
#: Characters of a digest.
DIGEST = 64

NODES = "tree string, at long, n long, digest string"
PATHS = "tree string, at long, path array<string>, subroot string, root string"


def leaf(*columns: Column) -> Column:
    """The digest of a row: each value after its size in bytes, or a dash where it is null."""
    texts = [c.cast("string") for c in columns]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def _hash(text: bytes) -> bytes:
    return sha256(text).hexdigest().encode()


class Block:
    """The nodes of an aligned block, level by level, each level as its digests in a row."""

    def __init__(self, digests: bytes, levels: int | None):
        """Build ``levels`` levels, or as many as it takes to reach a single node."""
        self.levels = [digests]
        while len(self.levels[-1]) > DIGEST if levels is None else len(self.levels) <= levels:
            below, run = self.levels[-1], FANOUT * DIGEST
            self.levels.append(b"".join(_hash(below[i:i + run]) for i in range(0, len(below), run)))

    @property
    def top(self) -> bytes:
        return self.levels[-1]

    def siblings(self, at: int) -> Iterator[tuple[bytes, bytes]]:
        """What stands before and after the node ``at``, and then its ancestors, in their runs."""
        for level in self.levels[:-1]:
            first = at - at % FANOUT
            yield level[first * DIGEST:at * DIGEST], level[(at + 1) * DIGEST:(first + FANOUT) * DIGEST]
            at //= FANOUT


def copied_ancestors(digest: bytes, siblings: list[tuple[bytes, bytes]]) -> list[bytes]:
    """The nodes that a version with this leaf has for itself, up to its root; it shares all others."""
    copies = []
    for before, after in siblings:
        digest = _hash(before + digest + after)
        copies.append(digest)
    return copies


def _block(part: pd.DataFrame, levels: int) -> Block:
    return Block("".join(part["digest"]).encode(), levels if part["n"].iat[0] > FANOUT**levels else None)


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The top of every block as a node of the next stage."""
    size = FANOUT**levels

    def build(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("at")
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "n": [-(-part["n"].iat[0] // size)],
                             "digest": [_block(part, levels).top.decode()]})

    return nodes.groupBy("tree", F.expr(f"at div {size}").alias("block")).applyInPandas(build, NODES)


def _stages(leaves: DataFrame, folder: str, levels: int) -> list[DataFrame]:
    """``leaves``, then the tops of their blocks and so on until every tree has one node."""
    stages = [leaves]
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        most = -(-most // FANOUT**levels)
        stages.append(saved(_tops(stages[-1].select("tree", "at", "n", "digest"), levels), f"{folder}/{len(stages)}"))
    return stages


def _with_paths(nodes: DataFrame, above: DataFrame, levels: int, finish, schema: str) -> DataFrame:
    """Every block's nodes with the path above them, given to ``finish`` together."""
    size = FANOUT**levels

    def run(key: tuple, part: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("at")
        texts = [t.encode() for t in upper["path"].iat[0]]
        return finish(part, _block(part, levels), list(zip(texts[::2], texts[1::2], strict=True)), upper)

    return nodes.groupBy("tree", F.expr(f"at div {size}")).cogroup(above.groupBy("tree", "at")).applyInPandas(run, schema)


def _paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """The siblings of every node and of its ancestors, up to the root of all trees."""

    def finish(part: pd.DataFrame, block: Block, upper: list[tuple[bytes, bytes]], roots: pd.DataFrame) -> pd.DataFrame:
        paths = [[t.decode() for pair in (*block.siblings(at % FANOUT**levels), *upper) for t in pair] for at in part["at"]]
        return pd.DataFrame({"tree": part["tree"], "at": part["at"], "path": paths,
                             "subroot": roots["subroot"].iat[0], "root": roots["root"].iat[0]})

    return _with_paths(nodes, above, levels, finish, PATHS)


def build_manifest(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Prove every row of ``leaves``: group, doc_id, leaf and ``changed``, the leaf after a change or null.

    Returns doc_id, leaf, subroot (of its group), root, proof_sha256 (digest of all
    siblings on the way to the root), version (the ancestors that a changed document
    copies, else null), folded_root (the root as computed from the changed leaf, or
    the leaf itself, and its siblings) and verified (whether that is the root).
    """
    folder = run_folder(leaves.sparkSession, "merkle-manifest")
    # Trees are named so that their names sort as the groups do, a null one first.
    named = leaves.select(F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("")).alias("tree"),
                          "doc_id", F.col("leaf").alias("digest"), "changed")
    numbered = saved(number_within_groups(named, ["tree"], [F.col("doc_id").asc_nulls_first(), "digest"]), f"{folder}/leaves")
    nodes = numbered.join(sent(numbered.groupBy("tree").agg(F.count(F.lit(1)).alias("n"))), "tree") \
        .select("tree", (F.col("position") - 1).alias("at"), "n", "digest", "doc_id", "changed")
    stages = _stages(nodes, folder, levels)

    subroots = stages[-1].select(F.lit("").alias("all"), F.col("tree").alias("name"), "digest")
    ranked = saved(number_within_groups(subroots, ["all"], ["name"]), f"{folder}/subroots")
    count = ranked.count()
    last = ranked.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("at"), F.lit(count).cast("long").alias("n"), "digest")
    upper = _stages(last, f"{folder}/upper", levels)
    root = upper[-1].select("tree", "at", F.expr("CAST(array() AS array<string>)").alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for stage in reversed(upper[:-1]):
        root = _paths(stage, root, levels)
    above = ranked.join(sent(root.drop("tree", "subroot")), ranked["position"] - 1 == root["at"]) \
        .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "path", F.col("digest").alias("subroot"), "root")
    above = saved(above, f"{folder}/paths")
    for stage in reversed(stages[1:-1]):
        above = _paths(stage, above, levels)

    def prove(part: pd.DataFrame, block: Block, upper: list[tuple[bytes, bytes]], roots: pd.DataFrame) -> pd.DataFrame:
        proofs, versions, folded = [], [], []
        shared = b"".join(before + after for before, after in upper)
        for at, digest, changed in zip(part["at"], part["digest"], part["changed"], strict=True):
            own = list(block.siblings(at % FANOUT**levels))
            proofs.append(sha256(b"".join(before + after for before, after in own) + shared).hexdigest())
            copies = copied_ancestors((changed or digest).encode(), own + upper)
            versions.append([c.decode() for c in copies] if changed else None)
            folded.append(copies[-1].decode() if copies else changed or digest)
        root = roots["root"].iat[0]
        return pd.DataFrame({"doc_id": part["doc_id"], "leaf": part["digest"], "subroot": roots["subroot"].iat[0], "root": root,
                             "proof_sha256": proofs, "version": versions, "folded_root": folded, "verified": [f == root for f in folded]})

    key = leaves.schema["doc_id"].dataType.simpleString()
    return _with_paths(nodes, above, levels, prove,
                       f"doc_id {key}, leaf string, subroot string, root string, proof_sha256 string, version array<string>, "
                       "folded_root string, verified boolean")
