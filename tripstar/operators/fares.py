"""Fare quotes from what is known before a trip starts.

The model is a small table of median fares: over all trips, per pickup zone, and per pair of zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.operators.cleaning import clean_strict
from tripstar.operators.joins import broadcast_if_small, null_safe_join_condition

#: A median counts as much as the more general one once it rests on this many trips.
STEADY_TRIPS = 100


def learn_fares(trips: DataFrame) -> DataFrame:
    """Median fares of the valid trips as (level, pickup_loc_id, dropoff_loc_id, n_trips, fare).

    Level 0 is a pair of zones, 1 a pickup zone and 3 all trips; a missing zone id is a zone of its own.
    Fares count in whole cents, so a zone holds a bounded number of distinct fares, which are counted
    before the medians are taken.
    """
    zones = ["pickup_loc_id", "dropoff_loc_id"]
    known = clean_strict(trips).select(F.col("PULocationID").alias(zones[0]), F.col("DOLocationID").alias(zones[1]), F.round("fare_amount", 2).alias("fare"))
    counts = known.groupBy(*zones, "fare").agg(F.count("*").alias("n"))
    medians = counts.groupingSets([zones, zones[:1], []], *zones).agg(
        F.grouping_id().cast("int").alias("level"), F.sum("n").alias("n_trips"), F.percentile("fare", 0.5, F.col("n")).alias("fare")
    )
    return medians.select("level", *zones, "n_trips", "fare")


def quote_fares(trips: DataFrame, medians: DataFrame) -> DataFrame:
    """A quote for each valid trip, as (source_row_id, fare_amount, quoted_fare).

    The pair's median leans on its pickup zone's, and that on the overall one, the more the fewer trips
    it rests on; pairs and zones never seen take the more general value. A quote depends on the trip's
    zones only. Without any learned trip all quotes are 0.
    """
    overall = medians.where("level = 3").first()
    by_zone = medians.where("level = 1").select(F.col("pickup_loc_id").alias("_zone"), F.col("n_trips").alias("n_zone"), F.col("fare").alias("fare_zone"))
    by_pair = medians.where("level = 0").select(
        F.col("pickup_loc_id").alias("_from"), F.col("dropoff_loc_id").alias("_to"), F.col("n_trips").alias("n_pair"), F.col("fare").alias("fare_pair")
    )
    rows = clean_strict(trips).select("source_row_id", "fare_amount", "PULocationID", "DOLocationID")
    rows = rows.join(broadcast_if_small(by_zone), null_safe_join_condition(rows, by_zone, [("PULocationID", "_zone")]), "left")
    rows = rows.join(broadcast_if_small(by_pair), null_safe_join_condition(rows, by_pair, [("PULocationID", "_from"), ("DOLocationID", "_to")]), "left")
    quote = F.lit(float(overall.fare or 0) if overall else 0.0)
    for level in ("zone", "pair"):
        n, fare = F.coalesce(f"n_{level}", F.lit(0)), F.coalesce(f"fare_{level}", F.lit(0.0))
        quote = (n * fare + STEADY_TRIPS * quote) / (n + STEADY_TRIPS)
    return rows.select("source_row_id", "fare_amount", quote.alias("quoted_fare"))
