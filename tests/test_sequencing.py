"""Parallel numbering equals the single-window numbering it replaces, for any partition count."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripstar.operators.sequencing import dense_rank_within, number_rows, sequence_within_group


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: a skewed group column, a sort key with NULLs and values with ties.
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # Group 1 holds most rows; group NULL and a few tiny groups are odd cases.
        group = 1 if i % 10 < 7 else (None if i % 10 == 7 else rng.choice([2, 3, 4]))
        key = rng.randint(0, 200) if i % 13 else None
        value = None if i % 17 == 0 else float(rng.randint(0, 50))
        rows.append((i, group, key, value))
    return spark.createDataFrame(rows, "id long, grp long, k long, v double")


@pytest.mark.parametrize("parts", [1, 3, 8, 32])
def test_number_rows_matches_global_row_number(spark, skewed, parts):
    got = number_rows(skewed, ["k", "id"], "n", num_partitions=parts)
    w = Window.orderBy(F.col("k").asc_nulls_last(), F.col("id").asc_nulls_last())
    want = skewed.withColumn("n", F.row_number().over(w).cast("long"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("parts", [1, 4, 16])
def test_sequence_and_lag_match_partitioned_window(spark, skewed, parts):
    got = sequence_within_group(skewed, "grp", ["k", "id"], seq_col="rn", lag_of="v", lag_col="prev", num_partitions=parts)
    w = Window.partitionBy("grp").orderBy(F.col("k").asc_nulls_last(), F.col("id").asc_nulls_last())
    want = skewed.withColumn("rn", F.row_number().over(w).cast("long")).withColumn("prev", F.lag("v").over(w))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_sequence_has_no_gaps_per_group(spark, skewed):
    got = sequence_within_group(skewed, "grp", ["k", "id"], seq_col="rn", num_partitions=8)
    stats = got.groupBy("grp").agg(F.count("*").alias("n"), F.min("rn").alias("lo"), F.max("rn").alias("hi"), F.count_distinct("rn").alias("d"))
    for r in stats.collect():
        assert r.lo == 1 and r.hi == r.n == r.d


def test_dense_rank_matches_window(spark, skewed):
    got = dense_rank_within(skewed, "grp", "v", "r")
    w = Window.partitionBy("grp").orderBy(F.col("v").desc_nulls_first())
    want = skewed.withColumn("r", F.dense_rank().over(w).cast("long"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("parts", [1, 5, 16])
def test_rank_matches_partitioned_window(spark, skewed, parts):
    from tripstar.operators.sequencing import rank_within_group

    got = rank_within_group(skewed, "grp", "v", "r", num_partitions=parts)
    w = Window.partitionBy("grp").orderBy(F.col("v").desc_nulls_first())
    want = skewed.withColumn("r", F.rank().over(w).cast("long"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
