"""What was known at a moment: each probe with the newest row of its key up to then.

A window over all rows of one key would put a hub station into one task. So
time is cut into buckets. A window per key and bucket sees only the rows of
that bucket, and before them the newest row of all earlier ones, which a
second window carries across buckets from one summary row for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(probes: DataFrame, rows: DataFrame, keys, at: str, time: str, bucket: str = "day") -> DataFrame:
    """All ``probes`` with ``latest``, the newest of ``rows`` with their keys and a ``time`` not after ``at``.

    ``latest`` is a struct of ``time`` and the other columns of ``rows``, and NULL where no such row
    exists. Of rows with one key and time, the greatest in column order counts, NULL lowest. Probes
    without a key or moment find nothing; rows without a key or time are never found.
    """
    keys = list(keys)
    value = F.struct(time, *(c for c in rows.columns if c not in (*keys, time)))
    known = rows.dropna(subset=[*keys, time]).select(*keys, F.col(time).alias("_at"), value.alias("latest"))
    asked = probes.select(*keys, F.col(at).alias("_at"), F.struct("*").alias("_probe"))
    known, asked = (df.withColumn("_bucket", F.date_trunc(bucket, "_at")) for df in (known, asked))

    # Every bucket that holds rows or probes, with its newest row, and what the buckets before it leave.
    buckets = known.drop("_at").unionByName(asked.drop("_at", "_probe"), allowMissingColumns=True)
    newest = buckets.groupBy(*keys, "_bucket").agg(F.max("latest").alias("latest"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = newest.select(*keys, "_bucket", F.col("_bucket").alias("_at"), F.max("latest").over(before).alias("latest"))

    events = known.unionByName(carried.where("latest IS NOT NULL")).unionByName(asked, allowMissingColumns=True)
    # The default frame takes in all rows of the same time, so a report at the very moment counts.
    so_far = Window.partitionBy(*keys, "_bucket").orderBy("_at")
    return events.withColumn("latest", F.max("latest").over(so_far)).where("_probe IS NOT NULL").select("_probe.*", "latest")


def states_on_grid(rows: DataFrame, key: str, time: str, columns, seconds: int = 3600) -> DataFrame:
    """The state of every key at each full step of time, from its first row to the last step that any row reaches.

    One row for each ``moment`` and key, with the time and ``columns`` of the newest row up to then. Of the rows between two steps only the newest can be a state, so the others are dropped
    before anything is shuffled. Time is cut into spans of about a day. The state in which each span opens is
    looked up, and every state is repeated up to the next one of its span only at the very end, so the steps are never sorted or shuffled.
    """
    step = seconds * 1_000_000
    span = step * max(1, 86_400 // seconds)
    micros = F.unix_micros(time)
    down = micros - F.pmod(micros, F.lit(step))
    up = F.when(down == micros, down).otherwise(down + step)
    rows = rows.dropna(subset=[key, time])
    newest = rows.groupBy(key, F.timestamp_micros(up).alias("moment")).agg(F.max(F.struct(time, *columns)).alias("state"))
    end = F.lit(rows.agg(F.max(down)).first()[0]).cast("long")

    at = F.unix_micros("moment")
    opening = at - F.pmod(at, F.lit(span))
    first = rows.groupBy(key).agg(F.min(up - F.pmod(up, F.lit(span))).alias("first")).where(F.col("first") <= end)
    openings = first.select(key, F.explode(F.transform(F.sequence("first", end, F.lit(span)), F.timestamp_micros)).alias("opened"))
    opened = as_of(openings, newest, [key], "opened", "moment").where("latest IS NOT NULL")
    later = newest.where((at > opening) & (at <= end))
    states = opened.select(key, F.col("opened").alias("moment"), "latest.state").unionByName(later.select(key, "moment", "state"))

    states = states.select(key, "state", at.alias("since"), opening.alias("opening"))
    following = F.lead("since").over(Window.partitionBy(key, "opening").orderBy("since"))
    last = F.coalesce(following - step, F.least(F.col("opening") + (span - step), end))
    held = states.withColumn("last", last).select(F.explode(F.sequence("since", "last", F.lit(step))).alias("moment"), key, "state")
    return held.select(F.timestamp_micros("moment").alias("moment"), key, "state.*")
