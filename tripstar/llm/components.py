"""Connected components of a graph given as pairs of ids, found by joins over the pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.session import new_work_path


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back, which cuts its lineage."""
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest id near them: each node's larger ones, or its smaller ones."""
    if larger:
        near = links.union(links.select("b", "a")).toDF("a", "b")
        low = near.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        near = near.where("b > a")
        return near.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
    return moved.union(low).distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id, as (id, component).

    ``links`` holds two columns of ids in any order; NULLs and self links are ignored. Alternates the
    two star steps of Kiveris et al. (2014) until every id points at its component's smallest, which
    takes a number of rounds logarithmic in practice. All links of one id meet in a single task of
    a join, so an id with very many links slows its round down.
    """
    a, b = (F.col(c) for c in links.toDF("a", "b").columns)
    links = links.toDF("a", "b").where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    links = stored(spark, links, "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return links.toDF("id", "component")
        state = found
        links = stored(spark, _stars(_stars(links, larger=True), larger=False), "links")
