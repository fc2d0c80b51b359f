"""The manifest against a tree built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from granary.llm.merkle_manifest import build_manifest, leaf


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def climb(nodes):
    """The top of ``nodes`` and the siblings on each node's way there."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % 8
            proofs[i].append((nodes[first:place], nodes[place + 1:first + 8]))
        nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        at = [place // 8 for place in at]
    return nodes[0], proofs


def fold(node, proof):
    for before, after in proof:
        node = h(*before, node, *after)
    return node


def plain(rows):
    """``rows`` of group, doc_id, leaf and changed leaf."""
    groups = {}
    for group, i, own, changed in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((i, own, changed))
    tops = {g: climb([own for _, own, _ in members]) for g, members in groups.items()}
    root, uppers = climb([top for top, _ in tops.values()])
    out = []
    for upper, (group, members) in zip(uppers, groups.items(), strict=True):
        top, proofs = tops[group]
        for (i, own, changed), proof in zip(members, proofs, strict=True):
            way = proof + upper
            folded = fold(changed or own, way)
            out.append((i, own, top, root, h(*[s for before, after in way for s in before + after]), folded, folded == root))
    return out


COLUMNS = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]


def found(rows, spark, **options):
    df = spark.createDataFrame(rows, "group string, doc_id long, leaf string, changed string")
    return build_manifest(df, **options)


def test_equals_plain_tree_over_several_stages(spark):
    rows = [("en", i, h("en", str(i)), h("new", str(i)) if i % 3 == 0 else None) for i in range(200)]
    rows += [(f"g{i:02}", 1000 + i, h(str(i)), None) for i in range(12)] + [("é", 5, h("e"), h("e"))]
    rows += [(None, 7, h("a"), None), (None, 7, h("a"), None), (None, None, h("b"), h("c")), ("", 1, h("d"), None)]
    for levels in (1, 4):
        out = found(rows, spark, levels=levels)
        assert sorted(map(repr, (tuple(r[c] for c in COLUMNS) for r in out.collect()))) == sorted(map(repr, plain(rows)))


def test_versions_copy_only_ancestors(spark):
    rows = [("a", i, h(str(i)), h("x") if i == 9 else None) for i in range(70)]
    out = {r.doc_id: r for r in found(rows, spark).collect()}
    assert [i for i, r in out.items() if r.version] == [9]
    assert len(out[9].version) == 3 and out[9].version[-1] == out[9].folded_root != out[9].root
    # Made anew with the changed leaf, the whole tree has that root.
    anew = [(g, i, changed or own, None) for g, i, own, changed in rows]
    assert found(anew, spark).first().root == out[9].folded_root


def test_single_and_no_rows(spark):
    only = found([("a", 1, h("x"), None)], spark).first()
    assert only.root == only.subroot == only.leaf == only.folded_root == h("x") and only.verified
    assert only.proof_sha256 == h()
    assert found([], spark).count() == 0


def test_leaf_tells_values_apart(spark):
    rows = [(1, "a", None), (1, None, "a"), (1, "", "a"), (None, "é", "-")]
    df = spark.createDataFrame(rows, "n int, s string, t string").select(leaf(F.col("n"), F.col("s"), F.col("t")).alias("leaf"))
    assert [r.leaf for r in df.collect()] == [h("1:1", "1:a", "-"), h("1:1", "-", "1:a"), h("1:1", "0:", "1:a"), h("-", "2:é", "1:-")]
