"""Named queries over a tables folder (``trips``, ``trip_redeliveries``, ``raw_trip_text``,
``taxi_zones`` stored as ``<name>.parquet``). Each takes ``(spark, tables_dir)`` and returns a
DataFrame; they are the entry points a scheduler or notebook calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators import audit, cleaning, demand, driver_counts, drivers, fares, fleet, marts, near_copies, quality, reports, star, value_drift, zones
from tripstar.operators.ordering import sort_result
from tripstar.plans import tables


# Cleaning and staging -----------------------------------------------------------------------

def clean_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips passing the seven strict rules."""
    return cleaning.clean_strict(tables.trips(spark, tables_dir))


def clean_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with positive distance and passengers."""
    return cleaning.clean_basic(tables.trips(spark, tables_dir))


def clean_for_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips the summary mart accepts."""
    return cleaning.clean_for_mart(tables.trips(spark, tables_dir))


def rejected_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips breaking each strict rule."""
    return cleaning.rejected_rule_counts(tables.trips(spark, tables_dir))


def rejected_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each delivered file loses to each rule set."""
    return cleaning.rejected_rows_by_file(tables.trips(spark, tables_dir))


def cleaning_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after each rule set."""
    return cleaning.cleaning_counts(tables.trips(spark, tables_dir))


def trip_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elapsed minutes of every trip."""
    return cleaning.trip_duration(tables.trips(spark, tables_dir)).select("source_row_id", "trip_duration_minutes")


def stg_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips staged for the star schema."""
    return cleaning.stg_trips(tables.trips(spark, tables_dir))


def stg_trips_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips staged from the all-text landing table."""
    return cleaning.stg_trips_from_text(tables.raw_trip_text(spark, tables_dir))


def stg_yellow_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean trip table staged for the daily marts."""
    return cleaning.stg_yellow_trips(_clean(spark, tables_dir))


def trip_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup and dropoff day of each clean trip."""
    return cleaning.trip_days(_clean(spark, tables_dir))


def _clean(spark, tables_dir):
    return cleaning.clean_basic(tables.trips(spark, tables_dir))


def _stg(spark, tables_dir):
    return cleaning.stg_trips(tables.trips(spark, tables_dir))


def _mart_rows(spark, tables_dir):
    return marts.mart_input(_clean(spark, tables_dir))


# Star schema ----------------------------------------------------------------------------------

def location_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pickup and dropoff ids of valid trips."""
    return star.location_ids(_stg(spark, tables_dir))


def dim_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location dimension, stored as a table."""
    return _stored(spark, "dim-locations", star.dim_locations(_stg(spark, tables_dir), tables.zones(spark, tables_dir)))


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time dimension, stored as a table."""
    return _stored(spark, "dim-time", star.dim_time(_stg(spark, tables_dir)))


def fact_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbered trip fact, stored as a table."""
    return _stored(spark, "fact-trips", star.fact_trips(_stg(spark, tables_dir)))


def fact_trips_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hash-keyed trip fact over clean trips."""
    return star.fact_trips_keyed(_clean(spark, tables_dir))


def load_zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup stored as a table (replacing earlier contents) and read back."""
    return _stored(spark, "taxi-zones", star.load_zone_lookup(tables.zones(spark, tables_dir)))


def _stored(spark, name, df):
    """Store a model under a fresh folder of the shared checkpoint folder and read it back."""
    from tripstar.session import new_work_path
    from tripstar.sources.sinks import materialize_table

    return materialize_table(df, new_work_path(spark, name))


def _zoned(spark, tables_dir):
    # The zone joins read the lookup directly; see ``star.trips_with_zone``.
    return _stg(spark, tables_dir), tables.zones(spark, tables_dir)


def trips_with_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips with their pickup zone."""
    stg, dim = _zoned(spark, tables_dir)
    return star.trips_with_zone(stg, dim)


def trips_with_time_and_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips with pickup time attributes and pickup zone."""
    stg, dim = _zoned(spark, tables_dir)
    return star.trips_with_time_and_zone(stg, dim)


# Zone analytics -------------------------------------------------------------------------------

def daily_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per pickup date and zone."""
    return zones.daily_zone_revenue(trips_with_time_and_zone(spark, tables_dir))


def rolling_7d_revenue_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily zone revenue with its seven-row rolling mean, sorted by zone and date."""
    rolled = zones.rolling_7d_revenue_by_zone(daily_zone_revenue(spark, tables_dir))
    return sort_result(rolled, "zone", "date")


def zone_driver_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per zone and driver."""
    return zones.zone_driver_revenue(trips_with_zone(spark, tables_dir))


def driver_ranking_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers ranked by revenue within each zone, sorted by zone and rank."""
    ranked = zones.driver_ranking_by_zone(zone_driver_revenue(spark, tables_dir))
    return sort_result(ranked, "zone", "revenue_rank")


def zone_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per zone and hour of day."""
    return zones.zone_hour_counts(trips_with_time_and_zone(spark, tables_dir))


def peak_hour_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest hour of each zone, sorted by zone."""
    peaks = zones.peak_hour_by_zone(zone_hour_counts(spark, tables_dir))
    return sort_result(peaks, "zone")


def zone_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per pickup and dropoff zone pair."""
    stg, lookup = _zoned(spark, tables_dir)
    return zones.zone_pair_flows(stg, lookup)


# Reports over the clean table -----------------------------------------------------------------

def trips_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips per payment type, largest first."""
    return reports.trips_by_payment_type(_clean(spark, tables_dir))


def hourly_avg_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distance per clock hour of pickup."""
    return reports.hourly_avg_distance(_clean(spark, tables_dir))


def top_tip_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-tipped clean trip of each day."""
    return reports.top_tip_per_day(_clean(spark, tables_dir))


def location_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips per pickup location id and hour of day."""
    return reports.location_hour_counts(_clean(spark, tables_dir))


def peak_hours_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every peak hour of each pickup location id."""
    return reports.peak_hours_by_location(location_hour_counts(spark, tables_dir))


# Marts ----------------------------------------------------------------------------------------

def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count, mean distance and mean fare of the clean table."""
    return marts.daily_metrics(_clean(spark, tables_dir))


def vendor_trip_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mart trip's position within its vendor."""
    return marts.vendor_trip_sequence(_mart_rows(spark, tables_dir))


def previous_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mart trip with its vendor's previous fare."""
    return marts.previous_fare(_mart_rows(spark, tables_dir))


def daily_fare_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of each mart trip's fare within its day."""
    return marts.daily_fare_rank(_mart_rows(spark, tables_dir))


def trip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-trip features of the summary mart."""
    f = marts.trip_features(_mart_rows(spark, tables_dir))
    return f.select(
        "source_row_id",
        "vendor_id",
        "trip_date",
        "pickup_hour",
        "fare_per_mile",
        "passenger_count_clean",
        "rn",
        "fare_rank",
        "prev_fare_amount",
    )


def daily_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary mart, stored as a table, sorted by day."""
    summary = marts.daily_trip_summary(marts.summary_rows(_mart_rows(spark, tables_dir)))
    stored = _stored(spark, "daily-trip-summary", summary)
    return sort_result(stored, "trip_date")


# Data checks ----------------------------------------------------------------------------------

def check_vendor_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips without a vendor."""
    return quality.check_not_null(_clean(spark, tables_dir), "VendorID").select("source_row_id")


def check_vendor_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor codes other than 1 and 2 in the clean trips."""
    return quality.check_accepted_values(_clean(spark, tables_dir), "VendorID", [1, 2])


def check_pickup_time_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips without a pickup time."""
    return quality.check_not_null(_clean(spark, tables_dir), "tpep_pickup_datetime").select("source_row_id")


def check_pickup_loc_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips without a pickup id."""
    return quality.check_not_null(_stg(spark, tables_dir), "pickup_loc_id").select("source_row_id")


def check_pickup_loc_in_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips whose pickup id is missing from the lookup."""
    orphans = quality.check_relationships(_stg(spark, tables_dir), "pickup_loc_id", tables.zones(spark, tables_dir), "location_id")
    return orphans.select("source_row_id", "pickup_loc_id")


def check_location_id_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location ids repeated in the location dimension."""
    return quality.check_unique(star.dim_locations(_stg(spark, tables_dir), tables.zones(spark, tables_dir)), "location_id")


def check_location_id_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location dimension rows without an id."""
    return quality.check_not_null(star.dim_locations(_stg(spark, tables_dir), tables.zones(spark, tables_dir)), "location_id")


def check_time_id_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timestamps repeated in the time dimension."""
    return quality.check_unique(star.dim_time(_stg(spark, tables_dir)), "time_id")


def check_time_id_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time dimension rows without a timestamp."""
    return quality.check_not_null(star.dim_time(_stg(spark, tables_dir)), "time_id")


def check_trip_id_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows without a trip id."""
    return quality.check_not_null(star.fact_trips(_stg(spark, tables_dir)), "trip_id")


def check_trip_key_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate keys shared by several keyed-fact rows."""
    return quality.check_unique(fact_trips_keyed(spark, tables_dir), "trip_unique_key")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten declared checks as one table. Staging is stored once and read back by the checks
    on staging, both dimensions and the fact, instead of being re-derived from the trips five
    times."""
    trips = tables.trips(spark, tables_dir)
    zone_table = tables.zones(spark, tables_dir)
    stg = _stored(spark, "stg-trips", cleaning.stg_trips(trips))
    return quality.quality_report(
        cleaning.clean_basic(trips),
        stg,
        zone_table,
        star.dim_locations(stg, zone_table),
        star.dim_time(stg),
        star.fact_trips(stg),
    )


# Delivery audits ------------------------------------------------------------------------------

def late_arriving_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered in another month's file than their pickup month."""
    return audit.late_arriving_trips(tables.trips(spark, tables_dir))


def resent_trip_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of re-sent identical trip rows."""
    return audit.resent_trip_copies(tables.trips(spark, tables_dir))


def duplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text landing rows loaded more than once."""
    return audit.duplicate_raw_rows(tables.raw_trip_text(spark, tables_dir))


def changed_redelivered_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redeliveries that change a loaded trip's amounts."""
    return audit.changed_redelivered_trips(tables.trips(spark, tables_dir), tables.redeliveries(spark, tables_dir))


def near_trip_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of trips that were probably recorded twice, with times up to a minute apart."""
    return near_copies.near_trip_copies(tables.trips(spark, tables_dir))


def delivery_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each file's fares and distances are from all files before, from stored summaries."""
    return value_drift.delivery_drift(_stored(spark, "value-summaries", value_drift.summarize_values(tables.trips(spark, tables_dir))))


def late_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rows per delivered file and month offset."""
    return audit.late_rows_by_file(tables.trips(spark, tables_dir))


def redelivery_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered rows per file: corrections, unchanged resends and new trips."""
    return audit.redelivery_kinds(tables.trips(spark, tables_dir), tables.redeliveries(spark, tables_dir))


def shared_zone_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone names shared by several ids."""
    return audit.shared_zone_names(tables.zones(spark, tables_dir))


def reconcile_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows per file: rejected, superseded or in the fact kept by trip key."""
    fact = fact_trips_by_key(spark, tables_dir)
    return audit.reconcile_fact_load(tables.trips(spark, tables_dir), tables.redeliveries(spark, tables_dir), fact)


# Drivers and fares ------------------------------------------------------------------------------

def driver_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's shifts with revenue and occupied time."""
    return drivers.driver_shifts(tables.trips(spark, tables_dir))


def overlapping_driver_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips recorded while another trip of the same driver was running."""
    return drivers.overlapping_driver_trips(tables.trips(spark, tables_dir))


def active_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different drivers on each day and in the 7 and 30 days up to it, from stored daily sketches."""
    return driver_counts.active_drivers(_stored(spark, "daily-drivers", driver_counts.daily_drivers(tables.trips(spark, tables_dir))))


def daily_peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most trips that ran at the same time on each date, and when."""
    return fleet.daily_peak_load(tables.trips(spark, tables_dir))


def waits_after_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long drivers wait for their next passenger after a dropoff in each zone."""
    return fleet.waits_after_dropoff(tables.trips(spark, tables_dir))


def forecast_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected pickups of every zone in each hour of the last delivered month, from the months before."""
    return demand.forecast_zone_demand(tables.trips(spark, tables_dir), tables.zones(spark, tables_dir))


def unusual_zone_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a zone had far more or far fewer pickups than usual for that weekday and hour."""
    return demand.unusual_zone_hours(tables.trips(spark, tables_dir))


def quote_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes for the trips of the last delivered file, learned from all files before it."""
    from tripstar.session import new_work_path
    from tripstar.sources.sinks import materialize_table

    trips = tables.trips(spark, tables_dir)
    last = F.lit(trips.agg(F.max("source_file")).first()[0])
    medians = materialize_table(fares.learn_fares(trips.where(F.col("source_file") < last)), new_work_path(spark, "fare-medians"))
    return fares.quote_fares(trips.where(F.col("source_file") == last), medians)


# Jobs that write tables ------------------------------------------------------------------------
# These store their results under a fresh folder of the session's shared checkpoint folder and
# return what they stored, read back.

def trips_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips written as headerless CSV and loaded back by position with the trips types."""
    from tripstar.session import new_work_path
    from tripstar.sources.csv_exchange import csv_round_trip

    return csv_round_trip(tables.trips(spark, tables_dir), new_work_path(spark, "trips-csv"))


def fact_trips_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact grown in two runs: all trips first, then trips plus redeliveries, appending
    only rows numbered above the stored maximum ``trip_id``."""
    from tripstar.plans.incremental import grow_fact_trips
    from tripstar.schema import TRIPS_COLUMNS
    from tripstar.session import new_work_path

    target = new_work_path(spark, "fact-incremental")
    trips = tables.trips(spark, tables_dir)
    grow_fact_trips(trips, target)
    arrived = tables.redeliveries(spark, tables_dir).select(*TRIPS_COLUMNS)
    grow_fact_trips(trips.unionByName(arrived), target)
    return spark.read.parquet(target)


def fact_trips_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact with one row per trip key, after a first load of the trips and a second run that
    merges the redeliveries."""
    from tripstar.plans.trip_fact import merge_trip_fact
    from tripstar.session import new_work_path

    first, second = new_work_path(spark, "trip-fact"), new_work_path(spark, "trip-fact")
    merge_trip_fact(tables.trips(spark, tables_dir), None, first)
    return merge_trip_fact(tables.redeliveries(spark, tables_dir), first, second)


def upsert_trips_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip table with redeliveries merged by trip key. The merge writes new copies of only the
    pickup months the redeliveries touch; the trips table itself is never overwritten."""
    from tripstar.plans.incremental import merge_months, read_merged
    from tripstar.session import new_work_path
    from tripstar.sources.files import table_path

    initial = table_path(tables_dir, "trips")
    root = new_work_path(spark, "trips-merged")
    merge_months(spark, tables.redeliveries(spark, tables_dir), 0, initial, root)
    return read_merged(spark, root, initial)


def restate_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and new daily metrics of every day that redelivered trips touch, after the stored daily table
    has been brought up to date."""
    from tripstar.plans.restatement import restate_daily_metrics as restate
    from tripstar.session import new_work_path
    from tripstar.sources.sinks import materialize_table

    stored = materialize_table(daily_metrics(spark, tables_dir), new_work_path(spark, "daily-metrics"))
    merged = upsert_trips_by_key(spark, tables_dir)
    return restate(stored, merged, tables.redeliveries(spark, tables_dir), new_work_path(spark, "daily-metrics"))


def trip_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every trip with the time it was valid, after two loads of redeliveries."""
    from tripstar.plans.trip_history import load_versions, read_history, start_history
    from tripstar.session import new_work_path

    started, root = new_work_path(spark, "history-start"), new_work_path(spark, "history")
    start_history(tables.trips(spark, tables_dir), started)
    redelivered = tables.redeliveries(spark, tables_dir)
    first, last = redelivered.agg(F.min("redelivered_at"), F.max("redelivered_at")).first()
    if first is not None:
        early = F.col("redelivered_at") <= F.lit(first + (last - first) / 2).cast("timestamp_ntz")
        load_versions(spark, redelivered.where(early), 0, started, root)
        load_versions(spark, redelivered.where(~early), 1, started, root)
    return read_history(spark, started, root)


def revenue_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue of each delivered file as known at the start of every later month."""
    from tripstar.plans.trip_history import revenue_as_known as as_known

    return as_known(trip_history(spark, tables_dir))


def load_fact_with_stored_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered and redelivered trips with the keys of a time dimension stored from the delivered ones."""
    times, trips = dim_time(spark, tables_dir), tables.trips(spark, tables_dir)
    arrived = trips.unionByName(tables.redeliveries(spark, tables_dir).select(*trips.columns))
    fact = star.with_stored_times(cleaning.stg_trips(arrived, keep=()), times)
    return fact.select(
        "source_row_id", "pickup_loc_id", "dropoff_loc_id", "pickup_time_id", "dropoff_time_id", "passenger_count", "trip_distance", "fare_amount", "total_amount"
    )


def maintain_zone_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored trips and revenue per date and zone, after a merge of redeliveries that changed only what they change."""
    from tripstar.plans.zone_totals import merge_with_totals, read_zone_totals, store_zone_totals
    from tripstar.session import new_work_path
    from tripstar.sources.files import table_path

    merged, totals, zone_table = new_work_path(spark, "trips-merged"), new_work_path(spark, "zone-totals"), tables.zones(spark, tables_dir)
    store_zone_totals(tables.trips(spark, tables_dir), zone_table, totals)
    merge_with_totals(spark, tables.redeliveries(spark, tables_dir), zone_table, 1, table_path(tables_dir, "trips"), merged, totals)
    return read_zone_totals(spark, totals)


def store_fact_by_time_and_zone(spark: SparkSession, tables_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """The trip fact stored in order of zone and day together, read back."""
    from tripstar.plans.clustered_fact import read_clustered_fact, store_clustered_fact
    from tripstar.session import new_work_path

    trips, path = tables.trips(spark, tables_dir), new_work_path(spark, "clustered-fact")
    store_clustered_fact(trips, path, files=1 + trips.count() // rows_per_file)
    return read_clustered_fact(spark, path)


def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every warehouse model built from the trips and the lookup; one summary row per model."""
    from tripstar.plans.warehouse import build_warehouse as build
    from tripstar.session import new_work_path

    return build(tables.trips(spark, tables_dir), tables.zones(spark, tables_dir), new_work_path(spark, "warehouse"))
