"""Longest silence between consecutive distinct times per key, skew-safe.

A window over all times of one key would put a hot key (a hub station, a
busy feed) into one task. Instead times are first cut into buckets (hours
by default): a window per (key, bucket) finds the gaps inside each bucket,
and a second window over the per-bucket (first, last) summaries finds the
gaps across bucket boundaries. Only one summary row per bucket reaches the
per-key step, so its size depends on the time span, not on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _seconds_between(later, earlier):
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("bigint")


def max_gap(df: DataFrame, keys, ts: str, bucket: str = "hour") -> DataFrame:
    """Per key: ``rows``, distinct ``times``, first and last time, ``max_gap_seconds``
    and ``gap_start``.

    The gap is the largest whole-second difference between consecutive
    distinct times (NULL with fewer than two); ``gap_start`` is the earlier
    time of that gap, the earliest when several tie. Repeated times collapse
    map-side (partial aggregation) before the first shuffle, so copies of
    one observation never gather in one task; the window then sees at most
    the distinct times of one key in one bucket.
    """
    keys = list(keys)
    rows = df.select(*keys, F.col(ts).alias("_ts")).withColumn("_b", F.date_trunc(bucket, "_ts"))
    times = rows.groupBy(*keys, "_b", "_ts").agg(F.count(F.lit(1)).alias("_rows"))
    inner_w = Window.partitionBy(*keys, "_b").orderBy("_ts")
    inner = times.withColumn("_prev", F.lag("_ts").over(inner_w))
    # (-gap, start): the minimum is the largest gap with the earliest start.
    candidate = F.when(
        F.col("_prev").isNotNull(),
        F.struct((-_seconds_between(F.col("_ts"), F.col("_prev"))).alias("neg"), F.col("_prev").alias("start")),
    )
    per_bucket = inner.groupBy(*keys, "_b").agg(
        F.min(candidate).alias("_inner"),
        F.min("_ts").alias("_first"),
        F.max("_ts").alias("_last"),
        F.count("_ts").alias("_n"),
        F.sum("_rows").alias("_rows"),
    )
    outer_w = Window.partitionBy(*keys).orderBy("_b")
    per_bucket = per_bucket.withColumn("_prev_last", F.lag("_last").over(outer_w))
    boundary = F.when(
        F.col("_prev_last").isNotNull(),
        F.struct(
            (-_seconds_between(F.col("_first"), F.col("_prev_last"))).alias("neg"),
            F.col("_prev_last").alias("start"),
        ),
    )
    best = F.least(F.col("_inner"), boundary)
    per_key = per_bucket.groupBy(*keys).agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_n").cast("bigint").alias("times"),
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
        F.min(best).alias("_best"),
    )
    return per_key.select(
        *keys,
        "rows",
        "times",
        "first_time",
        "last_time",
        (-F.col("_best.neg")).cast("bigint").alias("max_gap_seconds"),
        F.col("_best.start").alias("gap_start"),
    )
