"""Merkle proofs against a plain tree that keeps all of its levels."""

import random
from hashlib import sha256

import pytest

from tripstar.llm import merkle_manifest as mm


def _h(*nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def _plain_tree(nodes):
    """Root and the siblings of each node."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for path, i in zip(paths, at, strict=True):
            path.append(level[i ^ 1] if i ^ 1 < len(level) else "")
        at, level = [i // 2 for i in at], [_h(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], paths


@pytest.mark.parametrize("step", [1, 2, 10])
def test_proofs(spark, step):
    r = random.Random(step)
    rows = [(part, doc_id, _h(f"{part} {doc_id}")) for part, n in ((None, 3), ("a", 1), ("b", 37), ("é", 8), ("Z", 5)) for doc_id in r.sample(range(99), n)]
    rows += [("b", 7, "x"), ("b", 7, "y"), ("b", None, "z")]
    found = mm.merkle_proofs(spark, spark.createDataFrame([(*x, 5) for x in rows], "part string, doc_id long, leaf string, root int"), step).collect()

    parts = {}
    for row in sorted(rows, key=lambda x: (x[1] is None, x[1] or 0, x[2])):
        parts.setdefault(row[0], []).append(row)
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: _plain_tree([x[2] for x in parts[p]]) for p in order}
    root, top = _plain_tree([trees[p][0] for p in order])
    wanted = [(*x, trees[p][0], root, path + above) for p, above in zip(order, top, strict=True) for x, path in zip(parts[p], trees[p][1], strict=True)]
    assert sorted(map(str, wanted)) == sorted(str((*x[:5], [s[1:] for s in x.siblings])) for x in found)


def test_proofs_show_changes(spark):
    rows = spark.createDataFrame([("a", i, i, None) for i in range(1500)], "part string, doc_id long, n long, note string")
    rows = rows.select("part", "doc_id", mm.row_digest("n", "note").alias("leaf"), mm.row_digest(rows.n + (rows.doc_id % 3 == 0).cast("int"), "note").alias("now"))
    found = mm.merkle_proofs(spark, rows)
    found = found.select("doc_id", "leaf", (mm.folded_root("now", "siblings") == found.root).alias("same")).collect()
    assert sorted(x.doc_id for x in found) == list(range(1500))
    assert all(x.same == (x.doc_id % 3 > 0) for x in found) and {x.leaf for x in found if x.doc_id == 10} == {_h("2:10-")}


def test_single_leaf_and_empty_table(spark):
    row = mm.merkle_proofs(spark, spark.createDataFrame([("a", 1, "x")], "part string, doc_id long, leaf string")).first()
    assert (row.leaf, row.subroot, row.root, row.siblings) == ("x", "x", "x", [])
    assert mm.merkle_proofs(spark, spark.createDataFrame([], "part string, doc_id long, leaf string")).collect() == []
