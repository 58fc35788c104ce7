"""The similarity join against brute force over made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from tripstar.llm import jaccard_join
from tripstar.llm.jaccard_join import jaccard_components

SCHEMA = "doc_id long, text string, block string, label int"


def brute_force(rows):
    sets = {}
    for i, text in rows:
        words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    low = {i: i for i in sets}

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for a in ids:
        for b in ids:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                p, q = root(a), root(b)
                low[max(p, q)] = min(p, q)
    return sorted((i, len(sets[i]), root(i)) for i in sets)


def made_up_texts():
    """Random words; copies with growing numbers of changed words lie on both sides of the threshold."""
    r = random.Random(1)
    word = lambda: "".join(r.choices("abcdeé", k=4))
    texts = ["", None, " \t ", "one", "ONE", "one two three four", "one two three four", "One two x"]
    for n in (5, 6, 12, 60, 61, 200, 700):
        base = [word() for _ in range(n)]
        texts.append(" ".join(base))
        for edits in range(0, 12):
            copy = list(base)
            for _ in range(edits):
                copy[r.randrange(len(copy))] = word()
            texts.append("  ".join(copy[r.randrange(2) :]))
    passage = " ".join(word() for _ in range(55))
    texts += [f"{passage}\n{' '.join(word() for _ in range(r.randrange(3, 90)))}" for _ in range(60)]
    r.shuffle(texts)
    return [(3 * i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("tile", "representatives"), [(4096, 32), (7, 2), (7, 0)])
def test_components_match_brute_force(spark, monkeypatch, tile, representatives):
    monkeypatch.setattr(jaccard_join, "TILE", tile)
    monkeypatch.setattr(jaccard_join, "REPRESENTATIVES", representatives)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    found = sorted(tuple(r) for r in jaccard_components(spark, docs).collect())
    assert found == brute_force(rows)


def test_linked_members_of_a_large_block_are_not_copied_to_every_tile(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE", 10)
    label = F.when(F.col("id") < 2990, 0).otherwise(F.col("id"))
    members = spark.range(3000).select(F.lit(0).alias("at"), F.lit(7).alias("value"), F.col("id").alias("doc_id"), *(F.lit(0).alias(k) for k in ("key_a", "key_b")), label.alias("label"))
    dealt = jaccard_join._all_apart(members)
    assert dealt.count() == 2990 + 10 * 300
    met = dealt.where("label > 0").select("block", F.col("doc_id").alias("other")).join(dealt, "block").select("other", "doc_id").distinct()
    assert met.count() == 10 * 3000
    assert jaccard_join._near_representatives(members).count() < 3000 + 80 * 300


def test_low_similarity_links_texts_of_very_different_size(spark):
    words = [f"w{i}" for i in range(79)]
    docs = spark.createDataFrame([(1, " ".join(words[:34]), "x", 1), (2, " ".join(words), "x", 1)], SCHEMA)
    assert {x.component_id for x in jaccard_components(spark, docs, percent=40, functions=64).collect()} == {1}
    assert {x.component_id for x in jaccard_components(spark, docs, percent=41, functions=64).collect()} == {1, 2}


def test_empty_table_repeated_rows_and_missing_ids(spark):
    assert jaccard_components(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (7, "other words stand here now"), (3, "A B C D E F"), (None, "nobody has this text now"), (None, None)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA)
    found = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in jaccard_components(spark, docs).collect())
    assert found == [("3", 2, "3"), ("7", 1, "7"), ("7", 2, "3"), ("7", 2, "3"), ("None", 0, "None"), ("None", 1, "None")]
