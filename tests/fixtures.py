"""Hand-written trips for edge cases. All rows are made up for the tests; dates are in 2022."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripstar.schema import TRIP_COLUMNS, TRIPS_SCHEMA, ZONES_SCHEMA

NAN = float("nan")


def _t(text):
    return None if text is None else dt.datetime.strptime(f"2022-{text}", "%Y-%m-%d %H:%M:%S")


# row, vendor, pickup, dropoff, passengers, distance, PU, DO, payment, fare, tip, total, driver
EDGE_ROWS = [
    (1, 1, "01-02 08:00:00", "01-02 08:10:30", 1.0, 2.0, 1, 2, 1, 10.0, 2.0, 12.0, 101),
    (2, 1, "01-02 09:00:00", "01-02 09:20:00", 2.0, 4.0, 1, 3, 1, 20.0, 4.0, 24.0, 102),
    (3, 2, "01-02 09:00:00", "01-02 09:30:00", 1.0, 5.0, 2, 1, 2, 20.0, 4.0, 24.0, 101),
    (4, 1, "01-03 08:00:00", "01-03 08:15:00", 1.0, 2.0, 1, 2, 1, 10.0, None, 12.0, 101),
    (5, 2, "01-03 23:50:00", "01-04 00:10:00", 3.0, 6.0, 3, 1, 1, 30.0, 6.0, 36.0, 103),
    (6, 6, "02-01 09:00:00", "02-01 09:05:00", 1.0, 1.0, 1, 1, 3, 0.0, 0.0, 0.0, 103),
    (7, None, "02-01 10:00:00", "02-01 10:10:00", 1.0, 2.0, 9, 1, 2, 8.0, 1.0, 9.0, 101),
    (8, 2, "02-01 11:00:00", "02-01 11:10:00", 1.0, 2.0, None, 1, 2, 8.0, 0.0, 8.0, 102),
    (9, 1, "02-02 01:00:00", "02-02 01:10:00", 1.0, 0.0, 1, 2, 1, 5.0, 0.0, 5.0, 101),
    (10, 1, "02-02 02:00:00", "02-02 02:10:00", 1.0, NAN, 1, 2, 1, 5.0, 0.0, 5.0, 101),
    (11, 1, "02-02 03:00:00", "02-02 03:10:00", 0.0, 1.0, 1, 2, 1, 5.0, 0.0, 5.0, 101),
    (12, 1, "02-02 04:00:00", "02-02 04:10:00", None, 1.0, 1, 2, 1, 5.0, 0.0, 5.0, 101),
    (13, 1, "02-02 05:00:00", "02-02 05:10:00", 0.5, 1.0, 1, 2, 1, 5.0, 0.0, 5.0, 101),
    (14, 1, "02-02 06:00:00", "02-02 06:10:00", 1.0, 1.0, 1, 2, 1, -5.0, 0.0, 5.0, 101),
    (15, 1, "02-02 07:00:00", "02-02 07:10:00", 1.0, 1.0, 1, 2, 1, 5.0, 0.0, -1.0, 101),
    (16, 1, None, "02-02 08:10:00", 1.0, 1.0, 1, 2, 1, 5.0, 0.0, 5.0, 101),
    (17, 1, "02-02 09:00:00", None, 1.0, 1.0, 1, 2, 1, 5.0, 0.0, 5.0, 101),
    (18, 1, "02-02 10:00:00", "02-02 10:00:00", 1.0, 1.0, 1, 2, 1, 5.0, 0.0, 5.0, 101),
]

ZONE_ROWS = [(1, "North", "Alpha", "Yellow"), (2, "North", "Beta", "Yellow"), (3, "South", "Beta", "Boro"), (4, "South", "Gamma", "Boro")]


def trip_row(row, source_file="yellow_tripdata_2022-01.parquet", **overrides):
    rid, vendor, pu_t, do_t, pax, dist, pu, do, pay, fare, tip, total, driver = row
    values = {c: None for c in TRIP_COLUMNS}
    values.update(
        VendorID=vendor,
        tpep_pickup_datetime=_t(pu_t),
        tpep_dropoff_datetime=_t(do_t),
        passenger_count=pax,
        trip_distance=dist,
        PULocationID=pu,
        DOLocationID=do,
        payment_type=pay,
        fare_amount=fare,
        tip_amount=tip,
        total_amount=total,
        driver_id=driver,
    )
    values.update(overrides)
    return (rid, source_file, *[values[c] for c in TRIP_COLUMNS])


def edge_trips(spark, rows=None, **overrides):
    chosen = EDGE_ROWS if rows is None else [r for r in EDGE_ROWS if r[0] in rows]
    return spark.createDataFrame([trip_row(r, **overrides) for r in chosen], TRIPS_SCHEMA)


def edge_zones(spark, extra=()):
    return spark.createDataFrame(list(ZONE_ROWS) + list(extra), ZONES_SCHEMA)


def counted(rows, seen):
    """The same rows; ``seen``, an accumulator, goes up by one whenever a row is read."""
    keep = F.udf(lambda _: seen.add(1) or True, "boolean").asNondeterministic()
    return rows.where(keep(F.lit(1)))
