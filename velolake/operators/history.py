"""Master's full history: what each observation said, and from when to when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.schemas import MASTER_COLUMNS, OBSERVATION_KEY, UPDATABLE_COLUMNS


def master_history(staging: DataFrame) -> DataFrame:
    """Every state that a merge gave an observation, with the time span in which master held it.

    Each load counts as merged at its ``snapshot_time``. The first version of a key gives the columns
    that merges never change. Versions that change nothing make no row of their own. ``valid_to`` is
    the next row's ``valid_from``, and NULL for what master holds now.

    Repeated versions collapse before the first shuffle, so the windows see one row for each
    key and load at most.
    """
    rest = [c for c in MASTER_COLUMNS if c not in OBSERVATION_KEY]
    versions = staging.groupBy(*OBSERVATION_KEY, "snapshot_time").agg(F.max(F.struct(*rest)).alias("version"))
    in_order = Window.partitionBy(*OBSERVATION_KEY).orderBy("snapshot_time")
    state = F.struct(*(F.col(f"version.{c}") for c in UPDATABLE_COLUMNS))
    compared = versions.select(
        "*",
        F.first("version").over(in_order).alias("first_version"),
        state.eqNullSafe(F.lag(state).over(in_order)).alias("repeats"),
    )
    changes = compared.where("NOT repeats").withColumn("valid_to", F.lead("snapshot_time").over(in_order))

    def value(column: str) -> Column:
        if column in OBSERVATION_KEY:
            return F.col(column)
        return F.col(f"{'version' if column in UPDATABLE_COLUMNS else 'first_version'}.{column}").alias(column)

    return changes.select(*map(value, MASTER_COLUMNS), F.col("snapshot_time").alias("valid_from"), "valid_to")


def master_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """Master as it stood at a moment, one row for each observation merged by then."""
    at = F.lit(moment)
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).select(*MASTER_COLUMNS)
