"""The line field against enumeration of all labellings, and its accuracy on held-out documents."""

import itertools
import random

import numpy as np
from conftest import data_dir
from pyspark.sql import functions as F

from tripstar.llm import queries
from tripstar.llm.line_quality import marginals, quality_score, train_quality


def test_marginals_match_enumeration():
    r = np.random.default_rng(3)
    lines, moves = np.array([0, 1, 5, 7, 12]), r.normal(size=(2, 2))
    good = r.normal(size=12) * 3
    p, counts = marginals(good, moves, lines)
    want, want_counts = np.zeros(12), np.zeros((2, 2))
    for a, b in itertools.pairwise(lines):
        ways = list(itertools.product((0, 1), repeat=b - a))
        weight = np.array([np.exp(sum(good[a + i] * y for i, y in enumerate(w)) + sum(moves[x, y] for x, y in itertools.pairwise(w))) for w in ways])
        for w, share in zip(ways, weight / weight.sum(), strict=True):
            want[a:b] += share * np.array(w)
            for x, y in itertools.pairwise(w):
                want_counts[x, y] += share
    assert np.allclose(p, want) and np.allclose(counts, want_counts)


def test_held_out_accuracy(spark):
    scored = queries.document_quality(spark, data_dir("sf0.1")).where("held_out")
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    right = scored.join(labels, "doc_id").agg(F.count("*"), F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()
    assert right[0] > 500 and right[1] > 0.97


def test_odd_rows(spark):
    r = random.Random(4)
    prose = lambda: "\n".join(" ".join(r.choices(["the", "tree", "stands", "near", "water."], k=9)) for _ in range(4))
    rows = [(i, prose() if i % 2 else "BUY!!! NOW!!! $$$ " * 5, i % 2) for i in range(60)] + [(None, "x", 1), (90, None, 0), (91, "", None), (92, "x", 7)]
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q, 0) for i, _, q in rows], "doc_id long, quality int, toxic int")
    weights = train_quality(docs, labels)
    texts = [None, "", "\n\n", prose(), "BUY!!! NOW!!! $$$ " * 9, prose() * 20000]
    got = [x[0] for x in spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).select(quality_score(F.col("text"), weights)).collect()]
    assert all(0 <= x <= 1 for x in got) and got[3] > 0.7 > got[4] and got[5] > 0.7
    none = train_quality(docs, labels.limit(0))
    assert docs.limit(1).select(quality_score(F.col("text"), none)).first()[0] == 0.5
    assert docs.limit(0).select(quality_score(F.col("text"), weights)).collect() == []
