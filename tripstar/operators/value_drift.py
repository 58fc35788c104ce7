"""How far the values of each delivered file are from those of all files before, from stored summaries.

A summary is a quantile sketch. Sketches merge, so a new file is compared with all earlier ones without
reading their trips again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Size of a sketch. Shares of values are off by about 0.001 at most.
SKETCH_SIZE = 4000
#: Distributions are compared by this many quantiles of either side.
STEPS = 500


def summarize_values(trips: DataFrame, measures: tuple[str, ...] = ("fare_amount", "trip_distance")) -> DataFrame:
    """(source_file, measure, value_count, values): one sketch per file and measure, without NULL and NaN."""
    number = lambda c: F.when(~F.isnan(c), F.col(c))
    summary = lambda c: F.struct(F.lit(c).alias("measure"), F.count(number(c)).alias("value_count"), F.kll_sketch_agg_double(number(c), SKETCH_SIZE).alias("values"))
    by_file = trips.groupBy("source_file").agg(F.array(*map(summary, measures)).alias("summaries"))
    return by_file.select("source_file", F.inline("summaries"))


def delivery_drift(summaries: DataFrame) -> DataFrame:
    """Median and drift of every file and measure.

    The drift is the largest difference, over all numbers x, between the share of the file's values up to x
    and that of all files earlier by name; it is NULL if one of the two sides has no values.
    """
    by_name = Window.partitionBy("measure").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    own = F.when(F.col("value_count") > 0, F.col("values"))
    rows = summaries.withColumn("values", own).withColumn("earlier", F.kll_merge_agg_double("values").over(by_name))

    # Both sides as equally many quantiles: going up, a value of the file adds a step, an earlier one takes one off.
    shares = F.lit((np.arange(STEPS) + 0.5) / STEPS)  # one literal: an array of so many would be slow to plan
    moves = lambda side, step: F.transform(F.kll_sketch_get_quantile_double(side, shares), lambda x: F.struct(x.alias("x"), F.lit(step).alias("step")))
    steps = F.concat(moves("values", 1), moves("earlier", -1))
    compared = F.when(F.col("values").isNotNull() & (F.sum("value_count").over(by_name) > 0), steps)
    rows = rows.withColumn("steps", compared).select("source_file", "measure", "value_count", F.kll_sketch_get_quantile_double("values", F.lit(0.5)).alias("median"), F.inline_outer("steps"))
    upward = Window.partitionBy("source_file", "measure").orderBy("x").rangeBetween(Window.unboundedPreceding, 0)
    gaps = rows.withColumn("gap", F.abs(F.sum("step").over(upward)) / STEPS)
    return gaps.groupBy("source_file", "measure", "value_count", "median").agg(F.max("gap").alias("drift"))
