"""Similarity join of documents on the Jaccard similarity of their word shingles.

Equal shingle sets collapse into one representative first. Representatives then meet in blocks: each
of several independent hash functions puts a document under the smallest hash of its shingles, so two
documents of similarity s share a block with probability s per function (a link at 0.8 is in none of
16 blocks once in 10**11). Inside a block, a signature tree finds the links: members lie in order of
size, every node holds the OR of its members' shingle bitmaps and their range of sizes, and a
traversal of node pairs drops a pair as soon as the largest possible overlap is too small. Bitmaps are
a sixteenth of the shingle sets, so only they travel to all blocks; the sets follow for members with a
surviving partner, and a second traversal compares those exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.components import connected_components, stored
from tripstar.llm.hashing import mix, shingles, whole_groups, word_hashes
from tripstar.operators.joins import broadcast_if_small

#: Children of a tree node.
FAN_OUT = 8
#: Larger blocks are dealt out in tiles of about this many members.
TILE = 4096
#: About so many members of a large block first meet all its others.
REPRESENTATIVES = 32

_MEMBER = ["doc_id", "key_a", "key_b", "label"]

_seeds = np.random.Generator(np.random.PCG64(5)).integers(0, 2**63, (2, 64), dtype=np.uint64)
_FACTORS, _TERMS = _seeds[0] * np.uint64(2) + np.uint64(1), _seeds[1]


def _distinct_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield (first row, distinct shingles of each text), a slice of texts at a time."""
    for row, hashes, bounds in word_hashes(texts):
        yield row, [np.unique(shingles(hashes[lo:hi], words)) for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)]


def _set_key(found: np.ndarray) -> tuple[int, int]:
    return int(found.sum(dtype=np.uint64).view(np.int64)), int(mix(found ^ np.uint64(1)).sum(dtype=np.uint64).view(np.int64))


def _keyed(ids: pa.Array, sets: list[np.ndarray]) -> list[pa.Array]:
    """Columns doc_id, key_a, key_b and the size of each set."""
    keys = [_set_key(s) for s in sets]
    return [ids, *(pa.array([k[i] for k in keys], pa.int64()) for i in (0, 1)), pa.array([len(s) for s in sets], pa.int64())]


def _signatures(batches, words: int, functions: int):
    hashers = list(zip(_FACTORS[:functions], _TERMS[:functions], strict=True))
    for batch in batches:
        for row, sets in _distinct_sets(batch["text"], words):
            least = [np.array([np.min(s * f + t) for f, t in hashers] if len(s) else [], np.uint64).view(np.int64) for s in sets]
            columns = [*_keyed(batch["doc_id"].slice(row, len(sets)), sets), pa.array(least, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key_a", "key_b", "n_shingles", "least"])


def _bitmap(found: np.ndarray) -> np.ndarray:
    """One bit per shingle, in a power of two of at least four bits per shingle."""
    bits = 1 << max(6, (4 * len(found) - 1).bit_length())
    where = np.zeros(bits, bool)
    where[(found & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(where, bitorder="little").view(np.uint64)


def _shingle_sets(batches, words: int):
    for batch in batches:
        for row, sets in _distinct_sets(batch["text"], words):
            packed = [pa.array([f(s).tobytes() for s in sets], pa.binary()) for f in (_bitmap, np.asarray)]
            columns = [*_keyed(batch["doc_id"].slice(row, len(sets)), sets), *packed]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key_a", "key_b", "size", "bitmap", "shingles"])


class _Groups:
    """Union-find over the members of one block, by position."""

    def __init__(self, labels: np.ndarray):
        _, first, of = np.unique(labels, return_index=True, return_inverse=True)
        self.parent = first[of]

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def roots(self) -> np.ndarray:
        while (up := self.parent[self.parent]).tobytes() != self.parent.tobytes():
            self.parent = up
        return self.parent


def _tree(maps: np.ndarray, size: np.ndarray) -> list[dict]:
    """Levels from the members up to one root; each has bitmaps, size ranges and spare overlap.

    Shingles may share a bit, so common bits can undercount an overlap by a member's ``spare``: its
    shingles beyond the bits that it sets.
    """
    levels = [{"map": maps, "low": size, "high": size, "spare": size - np.bitwise_count(maps).sum(1, dtype=np.int64)}]
    while len(levels[-1]["low"]) > 1:
        below, starts = levels[-1], np.arange(0, len(levels[-1]["low"]), FAN_OUT)
        levels.append(
            {"map": np.bitwise_or.reduceat(below["map"], starts)}
            | {k: f.reduceat(below[k], starts) for k, f in (("low", np.minimum), ("high", np.maximum), ("spare", np.maximum))}
        )
    return levels


def _surviving_pairs(x: list[dict], y: list[dict], share: float, depth: int, i: np.ndarray, j: np.ndarray, same: bool):
    """Traverse both trees from node pairs (i, j) of level ``depth`` down to pairs of members."""
    p, q = x[min(depth, len(x) - 1)], y[min(depth, len(y) - 1)]
    batch = max(64, (1 << 19) // p["map"].shape[1])
    for at in range(0, len(i), batch):
        a, b = i[at : at + batch], j[at : at + batch]
        common = np.bitwise_count(p["map"][a] & q["map"][b]).sum(1, dtype=np.int64) + np.minimum(p["spare"][a], q["spare"][b])
        most = np.minimum(common, np.minimum(p["high"][a], q["high"][b]))
        # similarity s needs an overlap of s / (1 + s) of both sizes together
        keep = most + 1e-9 >= share / (1 + share) * (p["low"][a] + q["low"][b])
        a, b, most = a[keep], b[keep], most[keep]
        if not len(a):
            continue
        if depth == 0:
            yield a, b, most / (p["low"][a] + q["low"][b])
            continue
        step = np.arange(FAN_OUT)
        down_a = (a[:, None] * FAN_OUT + step if depth < len(x) else a[:, None] + step * 0)[:, :, None] + step * 0
        down_b = (b[:, None] * FAN_OUT + step if depth < len(y) else b[:, None] + step * 0)[:, None, :] + step[:, None] * 0
        top_a, top_b = (len(t[min(depth - 1, len(t) - 1)]["low"]) for t in (x, y))
        down_a, down_b = down_a.ravel(), down_b.ravel()
        ok = (down_a < top_a) & (down_b < top_b) & ((down_a <= down_b) if same else True)
        pairs = np.unique(down_a[ok] * top_b + down_b[ok])
        yield from _surviving_pairs(x, y, share, depth - 1, pairs // top_b, pairs % top_b, same)


def _likely_pairs(size: np.ndarray, maps: list[np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of members of one block that may reach the similarity, in batches, each with a rank."""
    order, width = np.argsort(size, kind="stable"), np.array([len(m) for m in maps])
    classes = {int(w): order[width[order] == w] for w in np.unique(width)}
    for words, members in classes.items():
        flat = np.stack([maps[i] for i in members])
        own = _tree(flat, size[members])
        partners = [(members, own, True)]
        # sizes differ by 100 / percent at most, and widths by less than twice that
        for wide in (w for w in classes if words < w and w * percent < 200 * words):
            # a wider bitmap folds onto a narrower one by OR of its parts
            wider = classes[wide]
            folded = np.stack([np.bitwise_or.reduce(maps[i].reshape(-1, words)) for i in wider])
            partners.append((wider, _tree(folded, size[wider]), False))
        for others, tree, same in partners:
            start = np.zeros(1, np.int64)
            for a, b, rank in _surviving_pairs(own, tree, percent / 100, max(len(own), len(tree)) - 1, start, start, same):
                yield members[a], others[b], rank


def _link_block(labels: np.ndarray, size: np.ndarray, maps: list[np.ndarray], sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Join the members of one block; returns each member's group as a position."""
    groups = _Groups(labels)
    for a, b, rank in _likely_pairs(size, maps, percent):
        roots = groups.roots()
        apart = np.flatnonzero(roots[a] != roots[b])
        for k in apart[np.argsort(-rank[apart], kind="stable")]:
            i, j = int(a[k]), int(b[k])
            if (p := groups.root(i)) != (q := groups.root(j)):
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    groups.parent[max(p, q)] = min(p, q)
    return groups.roots()


def _column(values: pa.ChunkedArray) -> np.ndarray | list[np.ndarray]:
    """Numbers as one array; binary values as an array each, which share the column's memory."""
    if not pa.types.is_binary(values.type):
        return values.to_numpy()
    found = []
    for chunk in values.chunks:
        _, offsets, data = chunk.buffers()
        bounds = np.frombuffer(offsets, np.int32)[chunk.offset : chunk.offset + len(chunk) + 1]
        found += [np.frombuffer(data, np.uint64, (hi - lo) // 8, lo) for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)]
    return found


def _blocks(batches, columns: list[str]):
    """Whole blocks of more than one label, each as (table rows, numpy columns)."""
    for table in whole_groups(batches, "block"):
        block = table["block"].to_numpy()
        cuts = np.flatnonzero(np.diff(block, prepend=block[0] - 1))
        for lo, hi in zip(cuts, [*cuts[1:], len(block)], strict=True):
            rows = table.slice(lo, hi - lo)
            values = [_column(rows[c]) for c in columns]
            if values[0].min() < values[0].max():
                yield rows, values


def _with_partners(batches, percent: int):
    """Members that may be similar to a member of another label in their block."""
    for rows, (labels, size, maps) in _blocks(batches, ["label", "size", "bitmap"]):
        found = np.zeros(len(labels), bool)
        for a, b, _ in _likely_pairs(size, maps, percent):
            apart = labels[a] != labels[b]
            found[a[apart]] = found[b[apart]] = True
        if found.any():
            yield from rows.drop_columns(["size", "bitmap"]).filter(pa.array(found)).to_batches()


def _block_links(batches, percent: int):
    """Links (id, other) that join the members of each block into its groups."""
    for rows, (labels, ids, size, maps, sets) in _blocks(batches, ["label", "doc_id", "size", "bitmap", "shingles"]):
        other = ids[_link_block(labels, size, maps, sets, percent)]
        moved = ids != other
        yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(other[moved])], ["id", "other"])


def _near_representatives(members: DataFrame) -> DataFrame:
    """Deal each block of more than TILE members out in tiles that all hold the block's representatives."""
    sizes = members.groupBy("at", "value").agg(F.count("*").alias("n")).where(F.col("n") > TILE)
    tiles, everywhere = F.ceil(F.col("n") / TILE), F.pmod(F.xxhash64("doc_id", F.lit(1)), "n") < REPRESENTATIVES
    own = F.pmod(F.xxhash64("doc_id"), tiles)
    members = members.join(broadcast_if_small(sizes), ["at", "value"])
    members = members.withColumn("tile", F.explode(F.when(everywhere, F.sequence(F.lit(0).cast("long"), tiles - 1)).otherwise(F.array(own))))
    return members.select(F.xxhash64("at", "value", "tile").alias("block"), *_MEMBER)


def _all_apart(members: DataFrame) -> DataFrame:
    """Deal blocks out so that any two members of different labels meet.

    A block of up to TILE members stays whole, a larger one becomes pairs of tiles. Members of its most
    common label have nothing to find among themselves and only go where others are, so a block of near
    copies that are linked already costs a few copies of each member, however large it is.
    """
    labels = members.groupBy("at", "value", "label").agg(F.count("*").alias("n"))
    sizes = labels.groupBy("at", "value").agg(F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("top")).where("n > top.n")
    large, tiles = F.col("n") > TILE, lambda n: F.ceil(n / TILE)
    sizes = sizes.select(
        "at", "value", F.when(large, F.col("top.label")).alias("common"),
        F.when(large, tiles(F.col("n") - F.col("top.n"))).otherwise(1).alias("others"),
        F.when(large, tiles(F.col("top.n"))).otherwise(0).alias("alike"),
    )
    one_of = lambda n: F.pmod(F.xxhash64("doc_id"), F.greatest(n, F.lit(1)))
    is_common = F.col("label") == F.col("common")
    own = F.when(is_common, F.col("others") + one_of(F.col("alike"))).otherwise(one_of(F.col("others")))
    meets = F.when(is_common, F.col("others")).otherwise(F.col("others") + F.col("alike"))
    members = members.join(sizes, ["at", "value"]).withColumn("own", own)
    members = members.withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), meets - 1)))
    return members.select(F.xxhash64("at", "value", F.least("own", "tile"), F.greatest("own", "tile")).alias("block"), *_MEMBER)


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Traverse all blocks of (block, doc_id, key_a, key_b, label)."""
    key = ["doc_id", "key_a", "key_b"]
    by_block = lambda df: df.repartition("block").sortWithinPartitions("block")
    hopeful = by_block(members.join(sets.drop("shingles"), key)).select("block", *key, "label", "size", "bitmap")
    hopeful = hopeful.mapInArrow(lambda b: _with_partners(b, percent), members.schema)
    return by_block(hopeful.join(sets, key)).mapInArrow(lambda b: _block_links(b, percent), "id long, other long")


def jaccard_components(spark: SparkSession, docs: DataFrame, percent: int = 80, words: int = 5, functions: int = 16) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs doc_id and text; other columns are ignored. Returns (doc_id, n_shingles,
    component_id) for every row, the component being the smallest doc_id reachable by links. A text
    shorter than ``words`` is one shingle; NULL and wordless texts have none and link with nothing.
    Rows that repeat a doc_id are each judged by their own text. A NULL doc_id takes part in no link
    and is its own component, which is NULL unless the text has copies.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = texts.mapInArrow(
        lambda batches: _signatures(batches, words, functions), "doc_id long, key_a long, key_b long, n_shingles long, least array<long>"
    )
    signed = stored(spark, signed, "signatures")
    key = ["key_a", "key_b"]
    classes = signed.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("doc_id"), F.first("least").alias("least"))
    members = classes.where("doc_id is not null").select("doc_id", *key, F.posexplode("least").alias("at", "value"))
    shared = members.groupBy("at", "value").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(spark, members.join(shared, ["at", "value"]), "blocks")

    wanted = broadcast_if_small(members.select("doc_id").distinct())
    sets = texts.join(wanted, "doc_id").mapInArrow(
        lambda b: _shingle_sets(b, words), "doc_id long, key_a long, key_b long, size long, bitmap binary, shingles binary"
    )
    sets = stored(spark, sets, "shingle-sets")

    # Each round joins further blocks and only looks at what is still apart. The first one links most
    # members of large blocks at little cost.
    found = None
    for deal, functions_of in ((_near_representatives, "at = 0"), (_all_apart, "at = 0"), (_all_apart, "at > 0")):
        now = members.where(functions_of)
        if deal is _near_representatives and now.groupBy("value").count().where(F.col("count") > TILE).isEmpty():
            continue
        if found is None:
            now = now.withColumn("label", F.col("doc_id"))
        else:
            label = found.select(F.col("id").alias("doc_id"), F.col("component").alias("label"))
            now = now.join(label, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
        new = _links(deal(now), sets, percent)
        found = connected_components(spark, new if found is None else found.union(new))

    classes = classes.select(*key, F.col("doc_id").alias("id")).join(found, "id", "left")
    classes = classes.select(*key, F.coalesce("component", "id").alias("class_component"))
    return signed.join(classes, key, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("class_component")).otherwise(F.col("doc_id")).alias("component_id")
    )
