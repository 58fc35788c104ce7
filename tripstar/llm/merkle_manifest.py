"""Merkle tree over a dataset's rows, with a proof for every row.

Rows are leaves of one tree per part (such as a language), and the parts' roots are leaves of a tree on
top. Only every tenth level of a tree is stored. Proofs are made one aligned subtree of up to 1,024 nodes
at a time: its missing levels are computed again from its stored nodes, give each node its siblings, and
are dropped.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripstar.llm.components import stored
from tripstar.operators.joins import broadcast_if_small
from tripstar.operators.sequencing import number_rows, sequence_within_group

_NODE = "tree long, place long, total long, node string"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values: each ``-`` if NULL, else its length in UTF-8 bytes, a colon and itself."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _digest(nodes: Iterable[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _levels(nodes: list[str], total: int, step: int) -> list[list[str]]:
    """A subtree's levels up to its top. Only that of a whole tree can be lower than ``step``."""
    levels = [nodes]
    for _ in range(min(step, (total - 1).bit_length())):
        below = levels[-1]
        levels.append([_digest(below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def _top(subtree: pa.Table, step: int) -> pa.Table:
    rows = subtree.select(["tree", "place", "total", "node"]).sort_by("place")
    first = rows.slice(0, 1).to_pylist()[0]
    top = _levels(rows["node"].to_pylist(), first["total"], step)[-1][0]
    return pa.table({"tree": [first["tree"]], "place": [first["place"] >> step], "total": [-(-first["total"] >> step)], "node": [top]})


def _with_siblings(subtree: pa.Table, above: pa.Table, step: int) -> pa.Table:
    """Add the siblings of every node up to the root, those above the subtree taken from its top's."""
    if not subtree.num_rows:
        return subtree.append_column("siblings", pa.array([], pa.list_(pa.string())))
    subtree = subtree.sort_by("place")
    levels = _levels(subtree["node"].to_pylist(), subtree["total"][0].as_py(), step)[:-1]
    rest, found = above["siblings"][0].as_py(), []
    for i in range(subtree.num_rows):
        own = []
        for depth, level in enumerate(levels):
            other = i >> depth ^ 1
            own.append(("<" if other < i >> depth else ">") + level[other] if other < len(level) else "")
        found.append(own + rest)
    return subtree.append_column("siblings", pa.array(found, pa.list_(pa.string())))


def _stored_levels(spark: SparkSession, leaves: DataFrame, step: int) -> list[DataFrame]:
    """The leaves and every ``step``-th level above, up to one node a tree."""
    levels, most = [leaves], leaves.agg(F.max("total")).first()[0] or 0
    while most > 1 or len(levels) == 1:
        tops = levels[-1].groupBy("tree", F.shiftright("place", step)).applyInArrow(lambda subtree: _top(subtree, step), _NODE)
        levels.append(stored(spark, tops, "tree-level"))
        most = -(-most >> step)
    return levels


def _proofs(levels: list[DataFrame], above: DataFrame, step: int) -> DataFrame:
    """Add ``siblings`` to the leaves, given those of each tree's root as (tree, place, siblings)."""
    for nodes in reversed(levels[:-1]):
        names = [f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema]
        tops = above.select("tree", "place", "siblings").groupBy("tree", "place")
        above = nodes.groupBy("tree", F.shiftright("place", step)).cogroup(tops).applyInArrow(
            lambda subtree, top: _with_siblings(subtree, top, step), ", ".join([*names, "siblings array<string>"])
        )
    return above


def merkle_proofs(spark: SparkSession, rows: DataFrame, step: int = 10) -> DataFrame:
    """Build the tree over ``rows`` and return a proof for each.

    ``rows`` needs part, doc_id and leaf (a digest, see ``row_digest``). Leaves of a part follow each other
    by doc_id, rows without one last and rows that share one by their leaf. Every two nodes in order make
    one of the next level, a last one alone makes one by itself; a part's single leaf is its root. Parts go
    by name in byte order, the NULL part first.

    Returns part, doc_id, leaf, subroot (the part's root), root and siblings, followed by other columns of
    ``rows``, except for such that have one of these names. Every ``step``-th level of a tree is stored. Siblings lead from the leaf to the root: ``<``
    or ``>`` tells the side, then comes the node; an empty one stands for a node without sibling.
    """
    others = [c for c in rows.columns if c not in ("part", "doc_id", "leaf", "subroot", "root", "siblings")]
    rows = stored(spark, rows.select("part", "doc_id", "leaf", F.struct(F.lit(0).alias("_"), *others).alias("others")), "leaves")
    parts = number_rows(rows.groupBy("part").agg(F.count("*").alias("total")), [F.col("part").isNotNull(), "part"], "tree")
    parts = stored(spark, parts, "parts")
    known = broadcast_if_small(parts.withColumnRenamed("part", "name"))
    leaves = rows.join(known, F.col("part").eqNullSafe(F.col("name"))).drop("name").withColumnRenamed("leaf", "node")
    leaves = sequence_within_group(leaves, "tree", ["doc_id", "node"], "place").withColumn("place", F.col("place") - 1)

    levels = _stored_levels(spark, leaves, step)
    subroots = levels[-1].select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), "node")
    subroots = subroots.withColumn("total", F.lit(parts.count()))
    top = _stored_levels(spark, subroots.select("tree", "place", "total", "node"), step)
    root = top[-1].first()
    above = spark.createDataFrame([(0, 0, [])], "tree long, place long, siblings array<string>")
    above = _proofs(top, above, step).select((F.col("place") + 1).alias("tree"), F.lit(0).cast("long").alias("place"), "siblings")

    subroots = broadcast_if_small(subroots.select((F.col("place") + 1).alias("tree"), F.col("node").alias("subroot")))
    found = _proofs(levels, above, step).join(subroots, "tree")
    return found.select("part", "doc_id", F.col("node").alias("leaf"), "subroot", F.lit(root and root.node).alias("root"), "siblings", *(f"others.`{c}`" for c in others))


def proof_digest(siblings: Column | str) -> Column:
    """SHA-256 of a proof's siblings, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.substr(s, F.lit(2))), ""), 256)


@F.arrow_udf(StringType())
def folded_root(leaf: pa.Array, siblings: pa.Array) -> pa.Array:
    """The root that follows from a leaf and its siblings."""

    def fold(node: str, others: list[str]) -> str:
        for other in others:
            node = _digest((other[1:], node) if other[:1] == "<" else (node, other[1:]))
        return node

    return pa.array([fold(a.as_py(), b.as_py()) for a, b in zip(leaf, siblings, strict=True)], pa.string())
