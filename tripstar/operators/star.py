"""The star schema: location and time dimensions and the trip fact.

``dim_time`` holds one row per distinct timestamp, so it is as large as the fact; it is never
broadcast. The fact's time keys are the trip's own timestamps, which are in ``dim_time`` by
construction (the dimension is built from the same valid trips), so the fact derives them
directly instead of joining a fact-sized table twice. Joins to a separately stored dimension are
available through the ``dim_time`` argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.columns import surrogate_key, weekday
from tripstar.operators.joins import broadcast_if_small
from tripstar.operators.sequencing import number_rows

FACT_ORDER = [
    "pickup_time",
    "dropoff_time",
    "pickup_loc_id",
    "dropoff_loc_id",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
]
FACT_COLUMNS = [
    "trip_id",
    "pickup_loc_id",
    "dropoff_loc_id",
    "pickup_time_id",
    "dropoff_time_id",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
]


def location_ids(stg: DataFrame, pickup_col: str = "pickup_loc_id", dropoff_col: str = "dropoff_loc_id") -> DataFrame:
    """Distinct location ids used as pickup or dropoff (NULL appears once), in one scan."""
    both = F.explode(F.array(F.col(pickup_col), F.col(dropoff_col)))
    return stg.select(both.alias("location_id")).distinct()


def dim_locations(stg: DataFrame, zones: DataFrame) -> DataFrame:
    """Each location id seen in ``stg`` left-matched to the zone lookup.

    Unknown ids (and the NULL id) keep NULL attributes; a lookup id stored twice gives two rows;
    lookup ids never used do not appear. Text is copied as stored.
    """
    ids = location_ids(stg)
    lookup = zones.select("location_id", "borough", "zone", "service_zone")
    return ids.join(broadcast_if_small(lookup), "location_id", "left").select(
        "location_id", "borough", "zone", "service_zone"
    )


def calendar_parts(ts_col: str) -> list:
    """date, year, month, day, hour and weekday (Sunday 0) of a timestamp column."""
    t = F.col(ts_col)
    return [
        F.to_date(t).alias("date"),
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
        F.hour(t).alias("hour"),
        weekday(t).alias("weekday"),
    ]


def dim_time(stg: DataFrame) -> DataFrame:
    """One row per distinct pickup or dropoff timestamp (full precision) with its calendar parts."""
    times = stg.select(F.explode(F.array("pickup_time", "dropoff_time")).alias("time_id")).distinct()
    return times.select("time_id", *calendar_parts("time_id"))


def with_stored_times(rows: DataFrame, dim_time_table: DataFrame) -> DataFrame:
    """Add ``pickup_time_id`` and ``dropoff_time_id``, the times as the stored dimension has them; a time that it
    lacks gives NULL, and no row is lost."""
    for end in ("pickup", "dropoff"):
        known = dim_time_table.select(F.col("time_id").alias(f"{end}_time_id"))
        rows = rows.join(known, F.col(f"{end}_time") == F.col(f"{end}_time_id"), "left")
    return rows


def fact_trips(stg: DataFrame, dim_time_table: DataFrame | None = None, keep=()) -> DataFrame:
    """Valid trips numbered ``trip_id`` = 1..N by pickup, dropoff, then the measures.

    The numbering is global and gap-free but runs in parallel (see ``sequencing.number_rows``).
    With ``dim_time_table`` the time keys come from left joins to that stored dimension (a time
    missing from it gives NULL); without it they are the trip's timestamps.
    """
    base = stg.select(*FACT_ORDER, *keep)
    numbered = number_rows(base, FACT_ORDER, "trip_id")
    if dim_time_table is None:
        pickup_id = F.col("pickup_time").alias("pickup_time_id")
        dropoff_id = F.col("dropoff_time").alias("dropoff_time_id")
        out = numbered
    else:
        out = with_stored_times(numbered, dim_time_table)
        pickup_id, dropoff_id = F.col("pickup_time_id"), F.col("dropoff_time_id")
    return out.select(
        "trip_id",
        "pickup_loc_id",
        "dropoff_loc_id",
        pickup_id,
        dropoff_id,
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "total_amount",
        *keep,
    )


def fact_trips_keyed(clean: DataFrame) -> DataFrame:
    """Basic-clean trips with ``trip_unique_key``: MD5 over vendor, both times and both zone ids.

    The key is not unique: re-sent copies and trips agreeing in those five fields share it.
    """
    key = surrogate_key("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID")
    return clean.select(
        "source_row_id",
        key.alias("trip_unique_key"),
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "payment_type",
    )


def _pickup_zone_join(stg: DataFrame, locations: DataFrame) -> DataFrame:
    # Every non-NULL pickup id of ``stg`` is in the location dimension built from ``stg``, so a left
    # join to either the dimension or the lookup itself gives the same rows: unknown ids keep NULL
    # attributes and an id stored twice matches twice. Joining the lookup directly spares a second
    # scan of the trips (the one that would collect the dimension's ids).
    dim = broadcast_if_small(locations.select("location_id", "borough", "zone", "service_zone"))
    rows = stg.where(F.col("pickup_loc_id").isNotNull())
    return rows.join(dim, rows["pickup_loc_id"] == dim["location_id"], "left")


def trips_with_zone(stg: DataFrame, locations: DataFrame) -> DataFrame:
    """Each valid trip joined on its pickup id to the location dimension (or the zone lookup).

    NULL pickup ids drop out; unknown ids keep a NULL zone; an id with two lookup rows gives two
    rows. The location side is small and broadcast after a size check, so the hot airport zone
    never concentrates in one shuffle partition.
    """
    return _pickup_zone_join(stg, locations).select(
        "source_row_id", "pickup_loc_id", "borough", "zone", "service_zone", "total_amount", "driver_id"
    )


def trips_with_time_and_zone(stg: DataFrame, locations: DataFrame, dim_time_table: DataFrame | None = None) -> DataFrame:
    """Star join: each valid trip with its pickup date, hour, weekday and pickup zone.

    The time attributes are those of ``dim_time`` for the pickup timestamp; without a stored
    ``dim_time_table`` they are computed from the timestamp itself, which gives the same rows
    (the dimension holds every valid pickup time, once).
    """
    zoned = _pickup_zone_join(stg, locations)
    if dim_time_table is None:
        t = F.col("pickup_time")
        parts = [F.to_date(t).alias("date"), F.hour(t).alias("hour"), weekday(t).alias("weekday")]
        return zoned.select("source_row_id", "pickup_time", *parts, "zone", "total_amount", "driver_id")
    dt = dim_time_table.select("time_id", "date", "hour", "weekday")
    both = zoned.join(dt, zoned["pickup_time"] == dt["time_id"], "inner")
    return both.select("source_row_id", "pickup_time", "date", "hour", "weekday", "zone", "total_amount", "driver_id")


def load_zone_lookup(zones: DataFrame) -> DataFrame:
    """The zone lookup as stored: nothing trimmed, normalised or deduplicated."""
    return zones.select("location_id", "borough", "zone", "service_zone")
