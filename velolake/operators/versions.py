"""Newest version of every observation key.

Staging holds every loaded version of an observation, repeats included. The
newest version wins: greatest ``snapshot_time``, ties broken by the remaining
columns in table order with NULL lowest. This is exactly the ordering of a
struct, so the winner is a grouped ``max(struct(...))``: a two-phase
aggregation that drops superseded versions map-side before the shuffle, and
whose result does not depend on row order or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.schemas import OBSERVATION_KEY


def newest_versions(
    df: DataFrame, keys=OBSERVATION_KEY, order_by: str = "snapshot_time"
) -> DataFrame:
    """One row per key: the winning version, all columns in input order."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_by]
    winners = df.groupBy(*keys).agg(F.max(F.struct(order_by, *rest)).alias("_w"))
    return winners.select(
        *[F.col(c) if c in keys else F.col(f"_w.{c}").alias(c) for c in df.columns]
    )


def rank_versions(df: DataFrame, keys=OBSERVATION_KEY, order_by: str = "snapshot_time") -> DataFrame:
    """Number the versions of each key, newest first (``row_num`` 1 wins)."""
    from pyspark.sql import Window

    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_by]
    w = Window.partitionBy(*keys).orderBy(
        *[F.col(c).desc_nulls_last() for c in [order_by, *rest]]
    )
    return df.withColumn("row_num", F.row_number().over(w))
