"""Counts and base scores against plain Python, and the model's gain on held-out documents."""

import math
import re
from collections import Counter

import numpy as np
from conftest import data_dir
from pyspark.sql import functions as F

from tripstar.llm import interpolated_lm, queries
from tripstar.llm.interpolated_lm import learn_weights, text_likelihoods

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, train boolean, score int"


def tokens(text):
    return [*WORD.findall("".join(c.lower() if c.isascii() else c for c in text or "")), None]


def test_counts_match_plain_python(spark, monkeypatch):
    monkeypatch.setattr(interpolated_lm, "BLOCK_BYTES", 200_000)
    monkeypatch.setattr(interpolated_lm, "BUCKET_BYTES", 300_000)
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "text", (F.col("doc_id") % 3 > 0).alias("train"))
    rows = [tuple(r) for r in docs.collect()] + [(5000, None, True), (5001, "", False), (5002, "É É É", None), (None, "the THE\x0bthe", True), (1, "twice", True)]
    found = text_likelihoods(spark, spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)).collect()
    seen = Counter(t for _, text, train in rows if train for t in tokens(text))
    n = sum(seen.values())
    want = Counter()
    for doc_id, text, train in rows:
        base = sum(math.log10((seen[t] + 0.5) / (n + 0.5 * (len(seen) + 1))) for t in tokens(text))
        want[doc_id, bool(train), len(tokens(text)), sum(seen[t] > 0 for t in tokens(text)), n, round(base, 5)] += 1
    assert Counter((x.doc_id, x.train, x.n_tokens, x.n_known, x.train_tokens, round(x.base_score, 5)) for x in found) == want


def test_held_out_texts_are_likelier_than_by_words_alone(spark):
    held_out = queries.text_likelihood(spark, data_dir("sf0.1")).where("held_out")
    model, base, n = held_out.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (model - base) / n > 0.05


def test_block_size_does_not_change_scores(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"the word {i % 7} follows the word {i % 5} here", i % 4 > 0, 1) for i in range(60)], SCHEMA)
    scores = lambda: {x.doc_id: round(x.score, 6) for x in text_likelihoods(spark, docs).collect()}
    whole = scores()
    monkeypatch.setattr(interpolated_lm, "BLOCK_BYTES", 100)
    assert scores() == whole


def test_weights_follow_the_better_share():
    cells = np.array([[3, -4, -40, 900], [3, 1, -8, 100], [5, -40, -4, 500]])
    weights = learn_weights(cells, n_words=10**6)
    assert weights[3, 0] > 0.8 and weights[5, 1] > 0.9 and np.allclose(weights.sum(1), 1)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", False, 1)], SCHEMA)
    assert text_likelihoods(spark, docs.limit(0)).collect() == []
    only = text_likelihoods(spark, docs).first()
    assert (only.n_tokens, only.n_known, only.train_tokens, only.score) == (3, 0, 0, 0.0)
