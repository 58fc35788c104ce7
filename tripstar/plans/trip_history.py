"""The history of every trip: each version of its row with the time that it was valid.

A delivered row is valid from the start, a redelivered one from its arrival, and both until the next
redelivery of their trip key. The history is kept by pickup month like the merged trip table, so a load of
redeliveries rewrites only the months it touches. It is the same in whatever order and in however many
loads the redeliveries arrive, and it answers what the trip table held at any moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.operators.cleaning import clean_strict
from tripstar.operators.demand import FILE_MONTH
from tripstar.operators.joins import null_safe_join_condition
from tripstar.plans.incremental import current_table, merge_months
from tripstar.schema import TRIP_KEY_COLUMNS, TRIPS_COLUMNS
from tripstar.session import new_work_path
from tripstar.sources.sinks import materialize_table

#: What a version has besides its trip. Delivered trips are stored without them until a load rewrites their month.
VERSION_TIMES = ("redelivered_at", "valid_to")


def start_history(trips: DataFrame, path: str) -> None:
    """Store the delivered trips as the first versions, all of them valid until further notice."""
    trips.select(*TRIPS_COLUMNS).write.parquet(path)


def add_versions(history: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Put redelivered rows into a history, each ending the version of its key (NULL equals NULL) before it.

    Delivered rows that share a key are valid side by side. Of redeliveries equal in key and arrival only
    the one with the largest ``source_row_id`` is a version, so adding a row twice changes nothing.
    """
    added = redelivered.select(*TRIPS_COLUMNS, F.col("redelivered_at").cast("timestamp_ntz").alias("redelivered_at"))
    arrived = history.where(F.col("redelivered_at").isNotNull()).drop("valid_to").unionByName(added)
    values = [c for c in TRIPS_COLUMNS if c not in TRIP_KEY_COLUMNS]
    versions = arrived.groupBy(*TRIP_KEY_COLUMNS, "redelivered_at").agg(F.max_by(F.struct(*values), "source_row_id").alias("row"))
    versions = versions.select(*TRIP_KEY_COLUMNS, "redelivered_at", "row.*")
    following = F.lead("redelivered_at").over(Window.partitionBy(*TRIP_KEY_COLUMNS).orderBy("redelivered_at"))

    # Redeliveries added before have ended the delivered rows of their keys already.
    ends = added.groupBy(*(F.col(c).alias(f"_k_{c}") for c in TRIP_KEY_COLUMNS)).agg(F.min("redelivered_at").alias("_end"))
    delivered = history.where(F.col("redelivered_at").isNull())
    delivered = delivered.join(ends, null_safe_join_condition(delivered, ends, [(c, f"_k_{c}") for c in TRIP_KEY_COLUMNS]), "left")
    delivered = delivered.withColumn("valid_to", F.least("valid_to", "_end"))
    return delivered.select(*history.columns).unionByName(versions.withColumn("valid_to", following))


def load_versions(spark: SparkSession, redelivered: DataFrame, load: int, started: str, root: str) -> None:
    """Merge redeliveries into the stored history as load number ``load``; a failed load can be repeated.

    ``started`` is the path given to ``start_history``, ``root`` a folder for the months rewritten since.
    """
    merge_months(spark, redelivered, load, started, root, merge=add_versions, merged_times=VERSION_TIMES)


def read_history(spark: SparkSession, started: str, root: str) -> DataFrame:
    """Every version of every trip with ``valid_from`` (NULL: from the start) and ``valid_to`` (NULL: still)."""
    return current_table(spark, started, root, merged_times=VERSION_TIMES).select(*TRIPS_COLUMNS, F.col("redelivered_at").alias("valid_from"), "valid_to")


def trips_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The trip table as it was at a moment, redeliveries that arrived at that moment included."""
    at = F.lit(moment).cast("timestamp_ntz")
    started, ended = F.col("valid_from") <= at, F.col("valid_to") <= at
    return history.where(F.coalesce(started, F.lit(True)) & ~F.coalesce(ended, F.lit(False))).drop("valid_from", "valid_to")


def revenue_as_known(history: DataFrame) -> DataFrame:
    """Valid trips and revenue of each delivered file as known at the start of every later month.

    Months run from the one after the file's to the one after the latest redelivery. Every version adds its
    trip at the first of these moments after it became valid and takes it off at the first after its end, so
    only one row per file and month is summed up over time. Those rows are stored in the shared folder.
    """
    amount = F.col("total_amount").cast("decimal(27,12)")
    moment = lambda c: F.add_months(F.trunc(c, "month"), 1)
    change = lambda at, sign: F.struct(at.alias("as_of"), F.lit(sign).cast("long").alias("trips"), (amount * sign).cast("decimal(28,12)").alias("revenue"))
    start = F.coalesce(moment("valid_from"), F.lit("0001-01-01").cast("date"))
    # The last moment and the delivered files are noted while the changes are summed up, which spares two more scans.
    seen = Observation()
    delivered = F.when(F.col("valid_from").isNull(), F.col("source_file"))
    rows = history.observe(seen, F.max(moment("valid_from")).alias("last"), F.collect_set(delivered).alias("files"))
    changes = clean_strict(rows).select("source_file", F.inline(F.array(change(start, 1), change(moment("valid_to"), -1)))).where("as_of is not null")
    sums = changes.groupBy("source_file", "as_of").agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
    sums = materialize_table(sums, new_work_path(history.sparkSession, "file-changes"))

    # Spark notes nothing about a table that it knows to be empty.
    noted = {"last": None, "files": []} if sums.isEmpty() and history.isEmpty() else seen.get
    last = F.lit(noted["last"]).cast("date")
    first = F.add_months(F.concat(F.regexp_extract("source_file", FILE_MONTH, 1), F.lit("-01")).try_cast("date"), 1)
    files = history.sparkSession.createDataFrame([(name,) for name in noted["files"]], "source_file string").where(first <= last)
    months = files.select("source_file", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("as_of"))
    so_far = Window.partitionBy("source_file").orderBy("as_of")
    known = sums.join(months.withColumn("reported", F.lit(True)), ["source_file", "as_of"], "full").select(
        "source_file", "as_of", "reported", F.sum("trips").over(so_far).alias("trips"), F.sum("revenue").over(so_far).alias("revenue")
    )
    total = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind)
    return known.where("reported").select("source_file", F.col("as_of").cast("timestamp_ntz").alias("as_of"), total("trips", "long").alias("total_trips"), total("revenue", "double").alias("total_revenue"))
