"""How stations are used over time: empty and full episodes, the usual week, and a forecast.

A busy station may hold a large part of all rows, so rows are put in order
within a station's day only. What crosses midnight is settled afterwards from
a few rows per station and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.functions.timecols import event_date

# Count column that is zero while a station is in the state.
STATES = {"empty": "free_bikes", "full": "empty_slots"}

# Observations that the wider average of a forecast weighs as much as.
FORECAST_PRIOR = 3.0


def state_episodes(observations: DataFrame) -> DataFrame:
    """Every unbroken run of a station's observations without bikes (``empty``) or docks (``full``).

    Observations whose count is null are passed over. An episode ends with
    the station's next observation out of the state, however long after;
    one still open has no end and no duration.
    """
    counts = F.array(*[F.struct(F.lit(state).alias("state"), F.col(column).alias("value")) for state, column in STATES.items()])
    rows = observations.select("station_id", "timestamp", F.inline(counts)).filter("value IS NOT NULL AND timestamp IS NOT NULL")
    rows = rows.select("station_id", "state", event_date(F.col("timestamp")).alias("day"), "timestamp", (F.col("value") == 0).alias("inside"))

    # Runs of one kind within a day, each with the start of the day's next run.
    day = ["station_id", "state", "day"]
    in_day = Window.partitionBy(*day).orderBy("timestamp", "inside")
    turned = F.coalesce(F.lag("inside").over(in_day) != F.col("inside"), F.lit(False))
    numbered = rows.withColumn("turned", turned.cast("int")).withColumn("run", F.sum("turned").over(in_day))
    runs = numbered.groupBy(*day, "run").agg(F.first("inside").alias("inside"), F.min("timestamp").alias("start_time"), F.count(F.lit(1)).alias("observations"))
    runs = runs.withColumn("next_start", F.lead("start_time").over(Window.partitionBy(*day).orderBy("run")))

    # Only a day's first and last run can go on across midnight.
    at_edge = (F.col("run") == 0) | F.col("next_start").isNull()
    within = runs.filter(~at_edge & F.col("inside")).select("station_id", "state", "start_time", F.col("next_start").alias("end_time"), "observations")
    across = Window.partitionBy("station_id", "state").orderBy("day", "run")
    goes_on = (F.col("run") == 0) & F.coalesce(F.lag("inside").over(across) == F.col("inside"), F.lit(False))
    edges = runs.filter(at_edge).withColumn("begins", (~goes_on).cast("int")).withColumn("following", F.lead("start_time").over(across))
    edges = edges.withColumn("episode", F.sum("begins").over(across)).filter("inside")
    joined = edges.groupBy("station_id", "state", "episode").agg(
        F.min("start_time").alias("start_time"),
        F.max_by(F.coalesce("next_start", "following"), F.struct("day", "run")).alias("end_time"),
        F.sum("observations").alias("observations"),
    )
    seconds = F.floor((F.unix_micros("end_time") - F.unix_micros("start_time")) / 1_000_000)
    return within.unionByName(joined.drop("episode")).select("station_id", "state", "start_time", "end_time", "observations", seconds.alias("duration_seconds"))


def _weekday(ts: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(ts) + 1).cast("int")


def usage_profile(observations: DataFrame) -> DataFrame:
    """Each station's usual week: availability, and bikes taken and returned, per weekday and hour.

    A change of free bikes counts in the hour of the later observation.
    """
    rows = observations.filter("timestamp IS NOT NULL").select("station_id", "timestamp", "free_bikes", "empty_slots", event_date(F.col("timestamp")).alias("day"))
    before = Window.partitionBy("station_id", "day").orderBy("timestamp", "free_bikes").rowsBetween(Window.unboundedPreceding, -1)
    sampled = rows.withColumn("change", F.col("free_bikes") - F.last("free_bikes", ignorenulls=True).over(before)).withColumn("sample", F.lit(True))

    # The change from a station's last count of one day to its first of the next.
    ends = rows.filter("free_bikes IS NOT NULL").groupBy("station_id", "day").agg(
        F.min(F.struct("timestamp", "free_bikes")).alias("first"), F.max(F.struct("timestamp", "free_bikes")).alias("last")
    )
    day_before = F.lag("last.free_bikes").over(Window.partitionBy("station_id").orderBy("day"))
    overnight = ends.select("station_id", F.col("first.timestamp").alias("timestamp"), (F.col("first.free_bikes") - day_before).alias("change"), F.lit(False).alias("sample"))

    both = sampled.drop("day").unionByName(overnight, allowMissingColumns=True)
    samples = F.count_if("sample")
    return both.groupBy("station_id", _weekday(F.col("timestamp")).alias("weekday"), F.hour("timestamp").alias("hour")).agg(
        samples.alias("samples"),
        F.avg("free_bikes").alias("avg_free_bikes"),
        F.avg("empty_slots").alias("avg_empty_slots"),
        (F.count_if(F.col("free_bikes") == 0) / samples).alias("empty_share"),
        (F.count_if(F.col("empty_slots") == 0) / samples).alias("full_share"),
        F.coalesce(F.sum(F.greatest(-F.col("change"), F.lit(0))), F.lit(0)).alias("bikes_out"),
        F.coalesce(F.sum(F.greatest("change", F.lit(0))), F.lit(0)).alias("bikes_in"),
    )


def availability_forecast(observations: DataFrame, cutoff, prior: float = FORECAST_PRIOR) -> DataFrame:
    """Free bikes to expect at each station in each hour of the seven days from ``cutoff``.

    The forecast is the station's mean for that weekday and hour before the
    cutoff. With few observations it leans on the mean for the hour on all
    days, and that on the station's overall mean.
    """
    start = F.lit(str(cutoff)).cast("timestamp")
    known = observations.filter((F.col("timestamp") < start) & F.col("free_bikes").isNotNull())
    slot = ["station_id", "weekday", "hour"]
    seen = known.groupBy("station_id", _weekday(F.col("timestamp")).alias("weekday"), F.hour("timestamp").alias("hour")).agg(
        F.sum("free_bikes").alias("bikes"), F.count(F.lit(1)).alias("n")
    )
    hours = F.explode(F.sequence(start, start + F.expr("INTERVAL 167 HOURS"), F.expr("INTERVAL 1 HOUR")))
    coming = seen.select("station_id").distinct().select("station_id", hours.alias("hour_start"))
    coming = coming.withColumns({"weekday": _weekday(F.col("hour_start")), "hour": F.hour("hour_start")})
    slots = coming.join(seen, slot, "left").fillna(0, ["bikes", "n"])

    overall, hourly = Window.partitionBy("station_id"), Window.partitionBy("station_id", "hour")
    mean = F.sum("bikes").over(overall) / F.sum("n").over(overall)
    of_hour = (F.sum("bikes").over(hourly) + prior * mean) / (F.sum("n").over(hourly) + prior)
    return slots.select("station_id", "hour_start", ((F.col("bikes") + prior * of_hour) / (F.col("n") + prior)).alias("expected_free_bikes"))
