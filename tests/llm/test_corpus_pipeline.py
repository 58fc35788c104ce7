"""Every stage of the corpus pipeline takes effect on made-up documents and keeps clean ones."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F


@pytest.fixture()
def tables(spark, work_dir):
    r = random.Random(11)
    prose = lambda n=60: "\n".join(" ".join("".join(r.choices("aeioulmnrst", k=r.randrange(2, 8))) for _ in range(n // 3)) + "." for _ in range(3))
    junk = lambda: "\n".join("BUY!!! $$$ NOW!!! " * 8 for _ in range(3))
    item = prose(40)
    docs = [(i, prose(), "en", r.choice(["a", "b", None])) for i in range(200)]
    docs += [(i, junk(), "en", "a") for i in range(200, 240)]
    docs += [(300 + i, docs[i][1] + " end", "en", "b") for i in range(10)]
    docs += [(400, docs[50][1] + "\n" + item, "en", "a"), (None, prose(), None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{work_dir}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in range(240) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{work_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    return work_dir


def test_stages(spark, tables):
    docs, ids = spark.read.parquet(f"{tables}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(spark, stage(spark, docs, tables), "stage")
        assert docs.columns == columns
        ids[name] = sorted(x.doc_id for x in docs.select("doc_id").collect() if x.doc_id is not None)
    clean = list(range(200))
    assert ids["quality"] == [*clean, *range(300, 310), 400]
    assert ids["near duplicates"] == [*clean, 400]
    assert ids["decontamination"] == clean
    assert 0 < len(set(ids["mixing"])) < 200 < len(ids["mixing"]) + 60
    found = corpus_pipeline.run(spark, tables).collect()
    assert sorted(x.doc_id for x in found if x.doc_id is not None) == ids["mixing"]


def test_repeated_and_missing_ids(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    text = {x.doc_id: x.text for x in docs.where("doc_id < 5 or doc_id = 400").collect()}
    item = spark.read.parquet(f"{tables}/benchmark.parquet").first().text
    rows = [(1, text[1]), (1, text[1]), (1, text[2]), (None, text[2]), (None, text[3]), (None, text[3]), (4, text[4]), (4, item), (None, item + " end")]
    docs = spark.createDataFrame([(*x, "en", "a") for x in rows], docs.schema)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, tables)
    found = sorted((str(x.doc_id), x.text) for x in kept.collect())
    assert found == sorted([("1", text[1]), ("1", text[2]), ("None", text[3]), ("4", text[4]), ("4", item)])
    clean = corpus_pipeline.remove_benchmark_leaks(spark, docs, tables)
    assert clean.columns == docs.columns and sorted(x.text for x in clean.collect()) == sorted(t for _, t in rows[:7])


def test_odd_texts_and_columns_with_the_names_of_working_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id < 20 or doc_id is null")
    extra = ["_row", "_place", "doc", "size", "copies", "component_id", "similarity", "block"]
    odd = spark.createDataFrame([(500, None), (501, ""), (502, "word " * 300_000)], "doc_id long, text string").selectExpr("doc_id", "text", "'en' lang", "'a' source")
    docs = docs.unionByName(odd).select("*", *(F.col("doc_id").alias(c) for c in extra))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = corpus_pipeline.stored(spark, stage(spark, docs, tables), "stage")
        assert found.columns == docs.columns
        assert found.where(" or ".join(f"not {c} <=> doc_id" for c in extra)).isEmpty()
        if name in ("near duplicates", "decontamination"):
            assert found.count() == docs.count()


def test_empty_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
