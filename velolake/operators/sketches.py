"""Approximate and one-pass summaries for monitoring at scale.

Sketch aggregates (HyperLogLog, quantile summaries) merge partial results
from every task, so a hot group costs one small sketch per task rather than
one task holding the group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.functions.timecols import week_start


def station_count_per_day(staging: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct reporting stations per network and UTC day.

    A HyperLogLog sketch with 2^14 slots has about 0.8% relative standard
    error and counts small sets exactly; the daily sketches could also be
    stored and merged into weekly or monthly counts with ``hll_union_agg``.
    """
    return staging.groupBy("network_id", F.to_date("timestamp").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("station_id", lg_config_k)).alias("stations")
    )


def availability_quantiles(master: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of free bikes per station-week.

    ``percentile_approx`` keeps a mergeable summary whose rank error is at
    most ``1/accuracy`` of the group size.
    """
    rows = master.filter(F.col("free_bikes").isNotNull())
    grouped = rows.groupBy("station_id", week_start(F.col("timestamp")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("free_bikes", [0.5, 0.9], accuracy).alias("_q"),
    )
    return grouped.select(
        "station_id",
        "week_start",
        "samples",
        F.col("_q")[0].cast("bigint").alias("p50_free_bikes"),
        F.col("_q")[1].cast("bigint").alias("p90_free_bikes"),
    )


def heavy_hitters(staging: DataFrame, share: float = 0.01) -> DataFrame:
    """Stations holding at least ``share`` of all rows, with their counts.

    Exact per-station counts come from a partially aggregated group-by, so a
    hot station costs one partial count per task. At most ``1 / share``
    stations can hold that much, so the greatest counts, with the total
    above them all, are enough to pick from: one pass, and no task sees more.
    """
    counts = staging.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
    summed = counts.rollup("station_id").agg(F.sum("n").alias("rows_estimate"), F.grouping("station_id").alias("is_total"))
    greatest = summed.orderBy(F.desc("rows_estimate"), F.desc("is_total")).limit(math.ceil(1 / share) + 1)
    with_total = greatest.withColumn("total", F.max("rows_estimate").over(Window.partitionBy()))
    return with_total.filter((F.col("is_total") == 0) & (F.col("rows_estimate") >= F.lit(share) * F.col("total"))).select(
        "station_id",
        "rows_estimate",
        (F.col("rows_estimate") / F.col("total")).alias("share_estimate"),
    )


def station_weeks(master: DataFrame, lg_entries: int = 16) -> DataFrame:
    """Per network and week a theta sketch of the stations that reported.

    A sketch counts exactly up to ``2 ** lg_entries`` stations, and any two can be compared without
    reading master again.
    """
    sketch = F.theta_sketch_agg("station_id", lg_entries).alias("stations")
    return master.groupBy("network_id", week_start(F.col("timestamp")).alias("week_start")).agg(sketch)


def weekly_churn(weeks: DataFrame) -> DataFrame:
    """Stations of each network and week, and those gained and lost since the week before.

    ``weeks`` are :func:`station_weeks` of rows with a network. Weeks without reports between a network's first and last are
    part of the result: all its stations are lost in the first of them, and gained when they return.
    """
    span = weeks.groupBy("network_id").agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    every = span.select("network_id", F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week_start"))
    now = weeks.select("network_id", "week_start", F.col("stations").alias("now"))
    before = weeks.select("network_id", F.date_add("week_start", 7).alias("week_start"), F.col("stations").alias("before"))
    pairs = every.join(now, ["network_id", "week_start"], "left").join(before, ["network_id", "week_start"], "left")

    def only_in(sketch: str, other: str) -> Column:
        # Without the other week, the difference is NULL and all stations count.
        return F.coalesce(F.theta_sketch_estimate(F.theta_difference(sketch, other)), F.theta_sketch_estimate(sketch), F.lit(0))

    stations = F.coalesce(F.theta_sketch_estimate("now"), F.lit(0))
    return pairs.select("network_id", "week_start", stations.alias("stations"), only_in("now", "before").alias("gained"), only_in("before", "now").alias("lost"))
