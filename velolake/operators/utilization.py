"""Weekly station utilization: the gold rollup and its evidence.

Per station, network and Monday week: a station is *frequently full* when
more than ``threshold`` of its observations have no free dock, *frequently
empty* when more than ``threshold`` have no bike. The share counts samples,
not time, and its denominator includes rows with NULL counts. Averages are
unrounded means of the non-null counts. One hash aggregation with partial
(map-side) aggregation; nothing else is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.functions.timecols import lookback_cutoff, week_start

GROUP_COLUMNS = ("station_id", "network_id", "week_start")


def frequency_flag(predicate: Column, threshold: float) -> Column:
    """True when the predicate's share of the group's rows exceeds threshold."""
    return (F.count_if(predicate) / F.count(F.lit(1))) > F.lit(threshold)


def weekly_utilization(observations: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Gold rows for every week present in ``observations``."""
    grouped = observations.groupBy(
        "station_id", "network_id", week_start(F.col("timestamp")).alias("week_start")
    )
    return grouped.agg(
        frequency_flag(F.col("empty_slots") == 0, threshold).alias("is_frequently_full"),
        frequency_flag(F.col("free_bikes") == 0, threshold).alias("is_frequently_empty"),
        F.avg("free_bikes").cast("double").alias("avg_free_bikes"),
        F.avg("empty_slots").cast("double").alias("avg_empty_slots"),
    )


def filter_lookback(observations: DataFrame, as_of=None, days: int = 7, date_column: str | None = None) -> DataFrame:
    """Rows from midnight ``days`` before ``as_of`` (default: today) onward; no upper bound.

    When the table is partitioned by event date, pass ``date_column`` so the
    cutoff also prunes partitions, not only row groups.
    """
    cutoff = lookback_cutoff(as_of, days)
    cond = F.col("timestamp") >= cutoff
    if date_column is not None:
        cond = cond & (F.col(date_column) >= F.to_date(cutoff))
    return observations.filter(cond)


def station_utilization_weekly(
    master: DataFrame, as_of=None, days: int = 7, threshold: float = 0.8, date_column: str | None = None
) -> DataFrame:
    """The gold report: utilization of the weeks since the lookback cutoff."""
    return weekly_utilization(filter_lookback(master, as_of, days, date_column), threshold)


def week_sample_counts(observations: DataFrame) -> DataFrame:
    """The sample counts behind each station-week's flags."""
    grouped = observations.groupBy(
        "station_id", "network_id", week_start(F.col("timestamp")).alias("week_start")
    )
    return grouped.agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("empty_slots") == 0).alias("full_samples"),
        F.count_if(F.col("free_bikes") == 0).alias("empty_samples"),
        F.count_if(F.col("free_bikes").isNull() | F.col("empty_slots").isNull()).alias("null_samples"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
