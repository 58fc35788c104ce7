"""The warehouse build: staging, dimensions, facts, marts and checks, in dependency order.

Staging is stored first and read back by every later model, so the trip files are cleaned once
rather than once per dependent model. Each model is one write of a lazy plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.operators import cleaning, marts, quality, reports, star
from tripstar.sources.sinks import materialize_table

# Models in build order: each reads only the trips, the lookup or models listed before it.
BUILD_ORDER = [
    "taxi_zone_lookup",
    "stg_trips",
    "dim_time",
    "dim_locations",
    "fact_trips",
    "yellow_trips_clean",
    "stg_yellow_trips",
    "fact_trips_keyed",
    "trip_days",
    "daily_metrics",
    "daily_trip_summary",
    "peak_hours_by_location",
    "quality_report",
]


def build_warehouse(trips: DataFrame, zones: DataFrame, target_root: str) -> DataFrame:
    """Build every model under ``target_root/<model>`` and return ``(model, position, rows)``.

    ``trips`` are raw trip rows (for example a landing folder's files); ``zones`` the lookup.
    """
    spark = trips.sparkSession
    root = target_root.rstrip("/")
    built: dict[str, DataFrame] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        built[name] = materialize_table(df, f"{root}/{name}")
        return built[name]

    lookup = store("taxi_zone_lookup", star.load_zone_lookup(zones))
    stg = store("stg_trips", cleaning.stg_trips(trips))
    dim_time = store("dim_time", star.dim_time(stg))
    dim_locations = store("dim_locations", star.dim_locations(stg, lookup))
    fact = store("fact_trips", star.fact_trips(stg))
    clean = store("yellow_trips_clean", cleaning.clean_basic(trips))
    store("stg_yellow_trips", cleaning.stg_yellow_trips(clean))
    store("fact_trips_keyed", star.fact_trips_keyed(clean))
    store("trip_days", cleaning.trip_days(clean))
    store("daily_metrics", marts.daily_metrics(clean))
    store("daily_trip_summary", marts.daily_trip_summary(marts.summary_rows(marts.mart_input(clean))))
    store("peak_hours_by_location", reports.peak_hours_by_location(reports.location_hour_counts(clean)))
    store("quality_report", quality.quality_report(clean, stg, lookup, dim_locations, dim_time, fact))

    counts = [(name, i + 1, built[name].count()) for i, name in enumerate(BUILD_ORDER)]
    summary = spark.createDataFrame(counts, "model string, position int, rows long")
    return summary.select("model", "position", F.col("rows"))
