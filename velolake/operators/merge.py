"""Upsert of staged observations into master, and the reports around it.

The upsert mirrors a SQL ``MERGE`` keyed on ``(station_id, timestamp)``:
only the newest staged version of a key takes part; a matched key takes the
winner's counts and flags (NULL included) and keeps master's network, name,
position and uid; an unmatched key is inserted whole; master rows without a
staged version stay. Both tables are brought together by key once, so it is a
pure function that can be rerun, and rerunning it on its own output changes
nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.operators.versions import newest_versions
from velolake.schemas import MASTER_COLUMNS, OBSERVATION_KEY, STAGING_COLUMNS, UPDATABLE_COLUMNS


def _tag(df: DataFrame, prefix: str, flag: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns], F.lit(True).alias(flag))


def _join_keys(t: DataFrame, s: DataFrame, keys) -> list:
    return [t["t_" + k] == s["s_" + k] for k in keys]


def merge_winners(
    master: DataFrame,
    winners: DataFrame,
    keys=OBSERVATION_KEY,
    update_cols=UPDATABLE_COLUMNS,
) -> DataFrame:
    """Apply already-deduplicated ``winners`` to ``master`` (13 columns each)."""
    keys = list(keys)
    t = _tag(master.select(*MASTER_COLUMNS), "t_", "_in_t")
    s = _tag(winners.select(*MASTER_COLUMNS), "s_", "_in_s")
    joined = t.join(s, _join_keys(t, s, keys), "full")
    out = []
    for c in MASTER_COLUMNS:
        if c in keys:
            value = F.when(F.col("_in_t"), F.col("t_" + c)).otherwise(F.col("s_" + c))
        elif c in update_cols:
            value = F.when(F.col("_in_s"), F.col("s_" + c)).otherwise(F.col("t_" + c))
        else:
            value = F.when(F.col("_in_t"), F.col("t_" + c)).otherwise(F.col("s_" + c))
        out.append(value.alias(c))
    return joined.select(*out)


def candidates(master: DataFrame, staging: DataFrame) -> DataFrame:
    """The rows of both tables in one, with ``_staged`` to tell them apart: what :func:`settle` decides on."""
    kept = master.withColumn("_staged", F.lit(False))
    return kept.unionByName(staging.withColumn("_staged", F.lit(True)), allowMissingColumns=True)


def settle(
    rows: DataFrame,
    keys=OBSERVATION_KEY,
    order_by: str = "snapshot_time",
    update_cols=UPDATABLE_COLUMNS,
) -> DataFrame:
    """The merged rows of :func:`candidates`.

    Rows that lie in ranges of their keys stay where they are, so nothing is
    shuffled again. ``keys`` may begin with a column that follows from the others.
    """
    keys = list(keys)
    rest = [c for c in STAGING_COLUMNS if c not in keys and c != order_by]
    # Keys match by plain equality, so a missing one matches nothing in the other table.
    apart = F.col("_staged") & reduce(Column.__or__, (F.col(k).isNull() for k in keys))
    of_key = Window.partitionBy(*keys, apart).orderBy("_staged")
    winner = F.max(F.when(F.col("_staged"), F.struct(order_by, *rest)))
    decided = rows.withColumns({
        "_winner": winner.over(of_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        "_place": F.row_number().over(of_key),
    })
    # Master's rows come first, so a staged row in first place has no match there.
    decided = decided.where("NOT _staged OR _place = 1")

    def value(column: str) -> Column:
        if column in keys:
            return F.col(column)
        taken = F.col("_staged") if column not in update_cols else F.col("_winner").isNotNull()
        return F.when(taken, F.col(f"_winner.{column}")).otherwise(F.col(column)).alias(column)

    return decided.select(*map(value, MASTER_COLUMNS))


def upsert(
    master: DataFrame,
    staging: DataFrame,
    keys=OBSERVATION_KEY,
    order_by: str = "snapshot_time",
    update_cols=UPDATABLE_COLUMNS,
) -> DataFrame:
    """The whole new master after merging the newest staged versions."""
    return settle(candidates(master, staging), keys, order_by, update_cols)


def _key_presence(master: DataFrame, staging: DataFrame, keys) -> DataFrame:
    keys = list(keys)
    m = master.select(*keys).distinct().withColumn("_in_m", F.lit(True))
    s = staging.select(*keys).distinct().withColumn("_in_s", F.lit(True))
    return m.join(s, keys, "full")


def outcome_counts(master: DataFrame, staging: DataFrame, keys=OBSERVATION_KEY) -> DataFrame:
    """One row: master keys updated, staged keys inserted, master keys untouched."""
    p = _key_presence(master, staging, keys)
    in_m = F.coalesce(F.col("_in_m"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    counts = p.agg(
        F.count_if(in_m & in_s).alias("updated"),
        F.count_if(~in_m & in_s).alias("inserted"),
        F.count_if(in_m & ~in_s).alias("untouched"),
    )
    return counts.withColumn(
        "master_rows_after", F.col("updated") + F.col("inserted") + F.col("untouched")
    )


def change_preview(
    master: DataFrame,
    staging: DataFrame,
    keys=OBSERVATION_KEY,
    update_cols=UPDATABLE_COLUMNS,
) -> DataFrame:
    """Keys the upsert would insert, or update with different values."""
    keys = list(keys)
    winners = newest_versions(staging, keys)
    t = _tag(master.select(*keys, *update_cols), "t_", "_in_t")
    s = _tag(winners.select(*keys, *update_cols, "snapshot_time"), "s_", "_in_s")
    joined = s.join(t, _join_keys(t, s, keys), "left")
    differs = F.lit(False)
    for c in update_cols:
        differs = differs | ~F.col("t_" + c).eqNullSafe(F.col("s_" + c))
    action = F.when(F.col("_in_t").isNull(), F.lit("insert")).when(differs, F.lit("update"))
    return (
        joined.select(
            *[F.col("s_" + k).alias(k) for k in keys],
            action.alias("action"),
            F.col("t_free_bikes").alias("old_free_bikes"),
            F.col("s_free_bikes").alias("new_free_bikes"),
            F.col("t_empty_slots").alias("old_empty_slots"),
            F.col("s_empty_slots").alias("new_empty_slots"),
            F.col("s_snapshot_time").alias("winner_snapshot_time"),
        )
        .filter(F.col("action").isNotNull())
    )


def reconcile(master: DataFrame, staging: DataFrame, keys=OBSERVATION_KEY) -> DataFrame:
    """Keys present in only one of master and staging."""
    keys = list(keys)
    m = master.select(*keys).distinct().withColumn("_in_m", F.lit(True))
    s = staging.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("staged_rows"), F.max("snapshot_time").alias("last_snapshot_time")
    )
    j = m.join(s, keys, "full")
    return j.filter(F.col("_in_m").isNull() | F.col("staged_rows").isNull()).select(
        *keys,
        F.when(F.col("_in_m").isNull(), F.lit("staging_only")).otherwise(F.lit("master_only")).alias("side"),
        F.coalesce(F.col("staged_rows"), F.lit(0)).cast("bigint").alias("staged_rows"),
        "last_snapshot_time",
    )


def weekly_replay(master: DataFrame, staging: DataFrame, keys=OBSERVATION_KEY) -> DataFrame:
    """Master after replaying the weekly runs over staging, in closed form.

    A weekly run merges every staged row with a snapshot time before the
    end of its Monday-to-Sunday week. The last run sees all staging, so
    counts and flags are the overall winner's. A key missing from the
    starting master was inserted by the first run that saw it: the run of
    the week of its earliest snapshot time, which saw exactly the key's rows
    of that week. So one aggregation finds two rows per key: the greatest
    version gives the counts, and the greatest one of the earliest week gives the
    insert-only columns. It drops superseded versions map-side, so staging is
    shuffled once, with no loop over weeks and no window over a key's rows.
    """
    keys = list(keys)
    rest = [c for c in staging.columns if c not in keys and c != "snapshot_time"]
    # Columns after the last insert-only one can't change which values the first run inserted.
    inserted = rest[: 1 + max(rest.index(c) for c in MASTER_COLUMNS if c not in (*keys, *UPDATABLE_COLUMNS))]
    # Earlier weeks rank higher, and rows without a snapshot time count as loaded before all others.
    earliness = F.coalesce(-F.unix_date(F.trunc(F.to_date("snapshot_time"), "week")), F.lit(2**31 - 1))
    agg = staging.groupBy(*keys).agg(
        F.max(F.struct("snapshot_time", *rest)).alias("_w"),
        F.max(F.struct(earliness.alias("_earliness"), "snapshot_time", *inserted)).alias("_f"),
    )

    # Counts and flags from the overall winner, the rest from the first run's.
    def pick(c):
        if c in keys:
            return F.col(c)
        return F.col(("_w." if c in UPDATABLE_COLUMNS else "_f.") + c).alias(c)

    winners = agg.select(*[pick(c) for c in MASTER_COLUMNS])
    return merge_winners(master, winners, keys)
