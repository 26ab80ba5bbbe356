"""Audits of staged and merged observations.

All are aggregations keyed so that a hot station never lands in one task
whole: groupings either include the observation time or are plain
aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velolake.operators.gaps import max_gap
from velolake.schemas import OBSERVATION_KEY


def _seconds(later, earlier):
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("bigint")


def duplicate_audit(staging: DataFrame) -> DataFrame:
    """Per load (``snapshot_time``): rows, exact repeats, keys, keys seen before.

    Every step is an aggregation with map-side partial aggregation, so exact
    copies collapse before any shuffle and a stuck station repeating one
    time in every load never gathers its rows in one task. A key was seen
    before in every load but its first, so counting the keys that each load
    brings first is enough, and no join by key is needed.
    """
    keys = list(OBSERVATION_KEY)
    distinct_rows = staging.groupBy(*staging.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_load_key = distinct_rows.groupBy("snapshot_time", *keys).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    loads = per_load_key.groupBy("snapshot_time").agg(
        F.sum("_rows").alias("rows"),
        (F.sum("_rows") - F.sum("_distinct")).alias("repeated_rows"),
        F.count(F.lit(1)).alias("keys"),
        F.lit(0).alias("first_keys"),
    )
    first_loads = staging.groupBy(*keys).agg(F.min("snapshot_time").alias("snapshot_time")).groupBy("snapshot_time").agg(
        *(F.lit(0).alias(name) for name in ("rows", "repeated_rows", "keys")), F.count(F.lit(1)).alias("first_keys")
    )
    summed = loads.unionByName(first_loads).groupBy("snapshot_time").agg(
        *(F.sum(name).cast("bigint").alias(name) for name in ("rows", "repeated_rows", "keys", "first_keys"))
    )
    # Rows without a load time have no earlier load.
    seen_before = F.when(F.col("snapshot_time").isNull(), 0).otherwise(F.col("keys") - F.col("first_keys"))
    return summed.select("snapshot_time", "rows", "repeated_rows", "keys", seen_before.alias("keys_seen_before"))


def stale_reports(staging: DataFrame, lag_seconds: int = 86_400) -> DataFrame:
    """Keys with a version loaded more than ``lag_seconds`` after the report."""
    per_key = staging.groupBy(*OBSERVATION_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("snapshot_time").alias("first_snapshot_time"),
        F.max("snapshot_time").alias("last_snapshot_time"),
    )
    lag_micros = F.unix_micros("last_snapshot_time") - F.unix_micros("timestamp")
    return per_key.filter(lag_micros > lag_seconds * 1_000_000).select(
        *OBSERVATION_KEY,
        "versions",
        "first_snapshot_time",
        "last_snapshot_time",
        _seconds(F.col("last_snapshot_time"), F.col("timestamp")).alias("max_lag_seconds"),
    )


def coordinate_drift(staging: DataFrame) -> DataFrame:
    """Stations reporting more than one distinct (latitude, longitude)."""
    positions = (
        staging.select("station_id", "latitude", "longitude")
        .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .distinct()
    )
    per_station = positions.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.min("latitude").alias("latitude_min"),
        F.max("latitude").alias("latitude_max"),
        F.min("longitude").alias("longitude_min"),
        F.max("longitude").alias("longitude_max"),
    )
    return per_station.filter(F.col("positions") > 1)


def coordinate_outliers(
    staging: DataFrame, latitude_range=(40.4, 40.9), longitude_range=(-74.3, -73.7)
) -> DataFrame:
    """Stations with rows outside the coordinate box or missing a coordinate."""
    lat, lon = F.col("latitude"), F.col("longitude")
    both = lat.isNotNull() & lon.isNotNull()
    inside = lat.between(*latitude_range) & lon.between(*longitude_range)
    per_station = staging.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(both & ~inside).alias("outside"),
        F.count_if(~both).alias("missing"),
    )
    return per_station.filter((F.col("outside") + F.col("missing")) > 0).select(
        "station_id", "rows", "outside", "missing"
    )


def network_name_history(staging: DataFrame) -> DataFrame:
    """Every (network, name) pair with its first and last observation."""
    return staging.groupBy("network_id", "network_name").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"),
    )


def partition_day_stats(master: DataFrame) -> DataFrame:
    """Per event date: rows, stations, and the largest one-station share."""
    per_station = master.groupBy(F.to_date("timestamp").alias("event_date"), "station_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_day = per_station.groupBy("event_date").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("stations"),
        F.max("_n").alias("top_station_rows"),
    )
    return per_day.withColumn("top_station_share", F.col("top_station_rows") / F.col("rows"))


def latest_status(observations: DataFrame, order=("timestamp",)) -> DataFrame:
    """Per station, the row that sorts last by ``order`` then the other columns."""
    cols = observations.columns
    rest = [c for c in cols if c not in order and c != "station_id"]
    best = observations.groupBy("station_id").agg(F.max(F.struct(*order, *rest)).alias("_w"))
    return best.select(*[F.col(c) if c == "station_id" else F.col("_w." + c).alias(c) for c in cols])


def report_gaps(master: DataFrame) -> DataFrame:
    """Per station: observations and the longest silence between reports."""
    gaps = max_gap(master, ["station_id"], "timestamp")
    return gaps.select("station_id", F.col("rows").alias("observations"), "max_gap_seconds", "gap_start")




def already_staged(silver_files: DataFrame, staging: DataFrame) -> DataFrame:
    """Per waiting silver file: rows, batch time and rows already in staging.

    Staging is reduced to one count per load time before the join, so the
    join input is one row per load, not per observation.
    """
    per_file = silver_files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.max("snapshot_time").alias("batch_time")
    )
    file_times = silver_files.select("file_name", "snapshot_time").distinct()
    loads = staging.groupBy("snapshot_time").agg(F.count(F.lit(1)).alias("_n"))
    hits = file_times.join(loads, "snapshot_time").groupBy("file_name").agg(F.sum("_n").alias("_staged"))
    joined = per_file.join(hits, "file_name", "left")
    staged = F.coalesce(F.col("_staged"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_name", "rows", "batch_time", staged.alias("staged_rows"), (staged > 0).alias("already_staged")
    )


def silver_load_preflight(silver_files: DataFrame, latest_name: str = "station-feed/latest_data.parquet") -> DataFrame:
    """Per waiting silver file: what loading it into staging would do.

    Silver files carry drifted types (epoch-microsecond times, counts as
    doubles). A file is skipped when it is the copy of the newest batch,
    and loading fails on any fractional count; rows with a missing key
    would be staged but could never match in the upsert. One aggregation
    per file, so the check costs one scan of the waiting files.
    """
    counts = ("free_bikes", "empty_slots", "ebikes")
    fractional = F.lit(False)
    for c in counts:
        fractional = fractional | (F.coalesce(F.col(c).cast("double") % 1, F.lit(0.0)) != 0)
    per_file = silver_files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(fractional).alias("fractional_count_rows"),
        F.count_if(F.col("station_id").isNull() | F.col("timestamp").isNull()).alias("missing_key_rows"),
        F.timestamp_micros(F.min("timestamp").cast("bigint")).alias("first_time"),
        F.timestamp_micros(F.max("timestamp").cast("bigint")).alias("last_time"),
    )
    is_latest = F.col("file_name") == latest_name
    return per_file.select(
        "file_name",
        "rows",
        is_latest.alias("latest_copy"),
        "fractional_count_rows",
        "missing_key_rows",
        "first_time",
        "last_time",
        (~is_latest & (F.col("fractional_count_rows") == 0)).alias("loads"),
    )


def file_layout(table: DataFrame, date_column: str = "event_date") -> DataFrame:
    """Per date of a partitioned table on disk: its files, their sizes, and whether they are clustered by station.

    A date is clustered if each of its files is in order of station and no
    station range of a file reaches into that of another.
    """
    rows = table.select(date_column, "station_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    before = F.lag("station_id").over(Window.partitionBy(date_column, "file").orderBy("row"))
    files = rows.withColumn("ordered", F.coalesce(before <= F.col("station_id"), F.lit(True))).groupBy(date_column, "file").agg(
        F.count(F.lit(1)).alias("file_rows"), F.min("station_id").alias("first"), F.max("station_id").alias("last"), F.bool_and("ordered").alias("ordered")
    )
    ended = F.lag("last").over(Window.partitionBy(date_column).orderBy("first", "last"))
    files = files.withColumn("apart", F.coalesce(ended <= F.col("first"), F.lit(True)))
    return files.groupBy(date_column).agg(
        F.sum("file_rows").alias("rows"),
        F.min("first").alias("first_station_id"),
        F.max("last").alias("last_station_id"),
        F.count(F.lit(1)).alias("files"),
        F.min("file_rows").alias("min_file_rows"),
        F.max("file_rows").alias("max_file_rows"),
        F.bool_and(F.col("ordered") & F.col("apart")).alias("clustered"),
    )
