"""Operators on hand-written rows: NULL, NaN, ties, zero durations, unknown and shared zones."""

from __future__ import annotations

import datetime as dt
import hashlib

from fixtures import edge_trips, edge_zones
from pyspark.sql import functions as F

from tripstar.operators import cleaning, marts, quality, reports, star, zones

VALID = list(range(1, 9))


def ids(df, col="source_row_id"):
    return sorted(r[0] for r in df.select(col).collect())


def test_rule_sets(spark):
    trips = edge_trips(spark)
    assert ids(cleaning.clean_strict(trips)) == VALID
    assert ids(cleaning.clean_basic(trips)) == VALID + [13, 14, 15, 16, 17, 18]
    assert ids(cleaning.clean_for_mart(trips)) == VALID + [11, 13, 15, 16, 17, 18]


def test_rule_laws(spark):
    trips = edge_trips(spark)
    strict = cleaning.clean_strict(trips)
    assert cleaning.clean_strict(strict).count() == strict.count()
    assert strict.exceptAll(cleaning.clean_basic(trips)).count() == 0
    assert strict.exceptAll(cleaning.clean_for_mart(trips)).count() == 0


def test_rejected_rows_name_every_broken_rule(spark):
    rejected = {r.source_row_id: r.failed_rules for r in cleaning.rejected_trips(edge_trips(spark)).collect()}
    assert sorted(rejected) == list(range(9, 19))
    assert rejected[9] == ["trip_distance"]
    assert rejected[10] == ["trip_distance"]
    assert rejected[11] == ["passenger_count"]
    assert rejected[12] == ["passenger_count"]
    assert rejected[13] == ["passenger_count"]
    assert rejected[14] == ["fare_amount"]
    assert rejected[15] == ["total_amount"]
    assert rejected[16] == ["pickup_present"]
    assert rejected[17] == ["dropoff_present"]
    assert rejected[18] == ["dropoff_after_pickup"]


def test_cleaning_counts(spark):
    counts = {r.rule_set: (r.original_rows, r.cleaned_rows) for r in cleaning.cleaning_counts(edge_trips(spark)).collect()}
    assert counts == {"strict": (18, 8), "basic": (18, 14), "mart": (18, 14)}


def test_duration_is_fractional_minutes(spark):
    d = {r[0]: r[1] for r in cleaning.trip_duration(edge_trips(spark)).select("source_row_id", "trip_duration_minutes").collect()}
    assert d[1] == 10.5
    assert d[18] == 0.0
    assert d[16] is None and d[17] is None


def test_surrogate_key(spark):
    keyed = star.fact_trips_keyed(edge_trips(spark, rows=[1, 7]))
    keys = {r.source_row_id: r.trip_unique_key for r in keyed.collect()}
    assert keys[1] == hashlib.md5(b"1-2022-01-02 08:00:00-2022-01-02 08:10:30-1-2").hexdigest()
    assert keys[7] == hashlib.md5(b"_dbt_utils_surrogate_key_null_-2022-02-01 10:00:00-2022-02-01 10:10:00-9-1").hexdigest()


def test_location_dimension(spark):
    stg = cleaning.stg_trips(edge_trips(spark, rows=VALID))
    dim = {r.location_id: (r.zone, r.borough) for r in star.dim_locations(stg, edge_zones(spark)).collect()}
    assert set(dim) == {1, 2, 3, 9, None}
    assert dim[9] == (None, None) and dim[None] == (None, None)
    assert dim[1] == ("Alpha", "North")


def test_repeated_lookup_id_doubles_its_dimension_row(spark):
    stg = cleaning.stg_trips(edge_trips(spark, rows=VALID))
    dim = star.dim_locations(stg, edge_zones(spark, extra=[(1, "North", "Alpha Annex", "Yellow")]))
    assert dim.where(F.col("location_id") == 1).count() == 2
    assert quality.check_unique(dim, "location_id").collect()[0].n_rows == 2


def test_time_dimension(spark):
    stg = cleaning.stg_trips(edge_trips(spark, rows=VALID))
    dim = star.dim_time(stg)
    assert dim.count() == 15
    sunday = dim.where(F.col("time_id") == F.lit(dt.datetime(2022, 1, 2, 8, 0))).collect()[0]
    assert sunday.weekday == 0 and sunday.hour == 8 and sunday.date == dt.date(2022, 1, 2)


def test_fact_numbering_follows_pickup_order(spark):
    stg = cleaning.stg_trips(edge_trips(spark, rows=VALID))
    fact = star.fact_trips(stg).orderBy("trip_id").collect()
    assert [r.trip_id for r in fact] == list(range(1, 9))
    assert [r.pickup_time_id for r in fact] == sorted(r.pickup_time_id for r in fact)
    assert fact[1].dropoff_time_id < fact[2].dropoff_time_id


def _mart(spark):
    return marts.mart_input(cleaning.clean_basic(edge_trips(spark)))


def test_daily_fare_rank(spark):
    ranks = {r.source_row_id: r.fare_rank for r in marts.daily_fare_rank(_mart(spark)).collect()}
    assert [ranks[i] for i in VALID] == [2, 1, 1, 2, 1, 2, 1, 1]


def test_previous_fare_crosses_days(spark):
    prev = {r.source_row_id: r.prev_fare_amount for r in marts.previous_fare(_mart(spark)).collect()}
    assert [prev[i] for i in VALID] == [None, 10.0, None, 20.0, 20.0, None, None, 30.0]


def test_vendor_sequence(spark):
    seq = {r.source_row_id: (r.vendor_id, r.rn) for r in marts.vendor_trip_sequence(_mart(spark)).collect()}
    assert seq[1] == (1, 1) and seq[2] == (1, 2) and seq[4] == (1, 3)
    assert seq[3] == (2, 1) and seq[5] == (2, 2) and seq[8] == (2, 3)
    assert seq[7] == (None, 1)
    assert seq[16][1] == max(v[1] for v in seq.values() if v[0] == 1)


def test_daily_trip_summary(spark):
    mart = marts.mart_input(cleaning.clean_basic(edge_trips(spark, rows=VALID)))
    rows = {r.trip_date.date(): r for r in marts.daily_trip_summary(marts.trip_features(mart)).collect()}
    days = [dt.date(2022, 1, 2), dt.date(2022, 1, 3), dt.date(2022, 2, 1)]
    assert [rows[d].total_trips for d in days] == [3, 2, 3]
    assert [rows[d].total_fare for d in days] == [50.0, 40.0, 16.0]
    assert [rows[d].unique_vendors for d in days] == [2, 2, 2]
    assert [rows[d].last_fare_amount for d in days] == [10.0, 20.0, 30.0]
    assert rows[dt.date(2022, 1, 3)].avg_tip == 6.0


def test_top_tip_per_day_prefers_null_tip(spark):
    top = reports.top_tip_per_day(cleaning.clean_basic(edge_trips(spark, rows=VALID)))
    assert ids(top) == [2, 4, 7]
    assert {r.rn for r in top.collect()} == {1}


def _zoned(spark):
    stg = cleaning.stg_trips(edge_trips(spark, rows=VALID))
    return stg, star.dim_locations(stg, edge_zones(spark))


def test_driver_ranking(spark):
    stg, dim = _zoned(spark)
    ranked = zones.driver_ranking_by_zone(zones.zone_driver_revenue(star.trips_with_zone(stg, dim)))
    got = {(r.zone, r.driver_id): r.revenue_rank for r in ranked.collect()}
    assert got == {("Alpha", 101): 1, ("Alpha", 102): 1, ("Alpha", 103): 3, ("Beta", 103): 1, ("Beta", 101): 2, (None, 101): 1}


def test_peak_hour_by_zone_takes_earliest_tie(spark):
    stg, dim = _zoned(spark)
    peaks = zones.peak_hour_by_zone(zones.zone_hour_counts(star.trips_with_time_and_zone(stg, dim)))
    assert {(r.zone, r.peak_hour, r.trip_count) for r in peaks.collect()} == {("Alpha", 8, 2), ("Beta", 9, 1), (None, 10, 1)}


def test_peak_hours_by_location_keeps_ties(spark):
    counts = reports.location_hour_counts(cleaning.clean_basic(edge_trips(spark, rows=VALID)))
    got = [tuple(r) for r in reports.peak_hours_by_location(counts).collect()]
    assert got == [(1, 8, 2), (1, 9, 2), (2, 9, 1), (3, 23, 1), (9, 10, 1), (None, 11, 1)]


def test_rolling_revenue_counts_rows_not_days(spark):
    stg, dim = _zoned(spark)
    rolled = zones.rolling_7d_revenue_by_zone(zones.daily_zone_revenue(star.trips_with_time_and_zone(stg, dim)))
    by_zone = {}
    for r in rolled.orderBy("zone", "date").collect():
        by_zone.setdefault(r.zone, []).append(r.rolling_7d_avg_revenue)
    assert by_zone == {"Alpha": [36.0, 24.0, 16.0], "Beta": [24.0, 30.0], None: [9.0]}


def test_rolling_revenue_eight_days(spark):
    days = [(dt.date(2022, 3, d), "Z", float(d)) for d in range(1, 9)]
    daily = spark.createDataFrame(days, "date date, zone string, total_revenue double")
    got = [r.rolling_7d_avg_revenue for r in zones.rolling_7d_revenue_by_zone(daily).orderBy("date").collect()]
    assert got == [1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 5.0]


def test_quality_report(spark):
    trips = edge_trips(spark, rows=VALID)
    stg = cleaning.stg_trips(trips)
    lookup = edge_zones(spark)
    report = quality.quality_report(
        cleaning.clean_basic(trips), stg, lookup, star.dim_locations(stg, lookup), star.dim_time(stg), star.fact_trips(stg)
    )
    failures = [(r.table_name, r.column_name, r.check_name, r.failures, r.passed) for r in report.collect()]
    assert len(failures) == 10
    failing = {(t, c, k) for t, c, k, n, ok in failures if n == 1 and not ok}
    assert failing == {
        ("yellow_trips_clean", "VendorID", "not_null"),
        ("yellow_trips_clean", "VendorID", "accepted_values"),
        ("stg_trips", "pickup_loc_id", "not_null"),
        ("stg_trips", "pickup_loc_id", "relationships"),
        ("dim_locations", "location_id", "not_null"),
    }
    assert all(ok for t, c, k, n, ok in failures if (t, c, k) not in failing)


def test_staged_passenger_count_rounds_half_even(spark):
    trips = edge_trips(spark, rows=[1, 2]).withColumn("passenger_count", F.when(F.col("source_row_id") == 1, 2.5).otherwise(3.5))
    got = {r.source_row_id: r.passenger_count for r in cleaning.stg_trips(trips).collect()}
    assert got == {1: 2, 2: 4}


def test_text_staging_parses_and_rejects_malformed_text(spark):
    from tripstar.schema import RAW_TEXT_SCHEMA, TRIP_COLUMNS

    # Made-up landing rows, including deliberately malformed text.
    def raw(**values):
        row = {c: "" for c in TRIP_COLUMNS}
        row.update(values)
        return tuple(row[c] for c in TRIP_COLUMNS)

    good = raw(
        VendorID="2.0", tpep_pickup_datetime="2023-03-12 02:30:00", tpep_dropoff_datetime="2023-03-12 02:40:00",
        passenger_count="1.0", trip_distance="1.5", PULocationID="132", DOLocationID="7.0",
        fare_amount="10", total_amount="12.5", driver_id="5",
    )
    staged = cleaning.stg_trips_from_text(spark.createDataFrame([good, good, raw()], RAW_TEXT_SCHEMA)).collect()
    assert len(staged) == 2
    assert staged[0].pickup_time == dt.datetime(2023, 3, 12, 2, 30) and staged[0].dropoff_loc_id == 7
    for bad in (raw(trip_distance="1,5"), raw(tpep_pickup_datetime="yesterday"), raw(PULocationID="2.5"), raw(tpep_pickup_datetime="2023"),
                raw(tpep_dropoff_datetime="2023-03-12"), raw(tpep_pickup_datetime="2023-03-12 02:30:00+01:00"), raw(fare_amount="12.5d")):
        df = cleaning.stg_trips_from_text(spark.createDataFrame([bad], RAW_TEXT_SCHEMA))
        try:
            df.collect()
        except Exception as exc:
            assert "unparseable" in str(exc)
        else:
            raise AssertionError("malformed text was accepted")


def test_day_and_hour_buckets_ignore_the_session_zone(spark):
    from tripstar.functions.columns import day_start, hour_start

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2023, 3, 12, 2, 30, 5),)], "t timestamp_ntz")
        row = df.select(day_start("t").alias("d"), hour_start("t").alias("h")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.d == dt.datetime(2023, 3, 12) and row.h == dt.datetime(2023, 3, 12, 2)


def test_sort_result(spark):
    from tripstar.operators.ordering import sort_result

    df = spark.createDataFrame([(1, None), (2, 5), (3, 7)], "a long, b long")
    assert [r.a for r in sort_result(df, "b").collect()] == [2, 3, 1]
    assert [r.a for r in sort_result(df, "-b").collect()] == [1, 3, 2]
    assert [r.a for r in sort_result(df, -1).collect()] == [3, 2, 1]
