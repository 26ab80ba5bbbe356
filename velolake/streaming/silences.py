"""Alerts for stations whose next report is overdue, kept right as reports arrive in any order.

The clock is the newest report of any station. Event-time timers follow it and
raise an alert while a station is still silent. Late reports must count too,
however old, so a report itself carries no event time: each row becomes one
report and one tick of the clock.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from velolake.streaming.jobs import read_published

_CHANGES = "station_id string, silent_since long, resumed_at long, removed boolean"
_STATE = "first long, last long, raised boolean, starts array<long>, ends array<long>"
_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def silences(times: np.ndarray, first: int, last: int, starts: np.ndarray, ends: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every silence over ``longest``, after reports at ``times`` join those known so far.

    What is known are the ``first`` and ``last`` report and the silences between them. All other
    reports lie closer together, so new ones among them change nothing.
    """
    points = np.unique(np.concatenate([times, [first, last], starts, ends]))
    begin, end = points[:-1], points[1:]
    within = np.searchsorted(starts, begin, "right") - 1
    silent = (begin >= last) | (end <= first)
    if len(starts):
        silent |= (within >= 0) & (end <= ends[within])
    silent &= end - begin > longest
    return begin[silent], end[silent]


class SilenceWatch(StatefulProcessor):
    """Keeps one station's silences and gives every change to them."""

    def __init__(self, longest: int):
        self.longest = longest

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("silences", _STATE)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        times = np.unique(np.concatenate([part["report"].unique() for part in rows])).astype(np.int64)
        known = self.state.get()
        first, last, raised, starts, ends = known or (int(times[0]), int(times[0]), False, [], [])
        old = dict(zip(starts, ends, strict=True))
        if raised:
            old[last] = None
        starts, ends = silences(times, first, last, *(np.array(x, np.int64) for x in (starts, ends)), self.longest)
        new = dict(zip(starts.tolist(), ends.tolist(), strict=True))
        newest = max(last, int(times[-1]))
        if raised and newest == last:
            new[last] = None
        if known is None or newest > last:
            if known is not None:
                self.handle.deleteTimer(self._overdue(last))
            self.handle.registerTimer(self._overdue(newest))
        self.state.update((min(first, int(times[0])), newest, raised and newest == last, starts.tolist(), ends.tolist()))
        changed = [(key[0], since, new.get(since), since not in new) for since in old.keys() | new.keys() if old.get(since, -1) != new.get(since, -1)]
        yield self._changes(changed)

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        first, last, _, starts, ends = self.state.get()
        self.state.update((first, last, True, starts, ends))
        yield self._changes([(key[0], last, None, False)])

    def _overdue(self, last: int) -> int:
        """The timer for a station's last report, in milliseconds; it runs out once the clock is beyond."""
        return (last + self.longest) // 1000

    @staticmethod
    def _changes(rows: list[tuple]) -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=["station_id", "silent_since", "resumed_at", "removed"])
        return found.astype({"silent_since": "int64", "resumed_at": "Int64", "removed": "bool"})


def silence_stream(reports: DataFrame, path: str, checkpoint: str, max_silence: dt.timedelta) -> None:
    """Follow a stream of reports (``station_id``, ``timestamp``) and write every change of an alert below ``path``.

    Each batch has a folder of its own, which a replayed batch writes again. A restart goes on from the
    checkpoint. :func:`read_alerts` gives the alerts as they stand.
    """
    spark = reports.sparkSession
    report, tick = F.unix_micros("timestamp").alias("report"), F.col("timestamp").alias("clock")
    both = F.array(F.struct(report, F.lit(None).cast("timestamp").alias("clock")), F.struct(F.lit(None).cast("long").alias("report"), tick))
    rows = reports.dropna(subset=["station_id", "timestamp"]).select("station_id", F.inline(both)).withWatermark("clock", "0 seconds")
    watch = SilenceWatch(max_silence // dt.timedelta(microseconds=1))
    changes = rows.where("clock IS NULL").groupBy("station_id").transformWithStateInPandas(watch, _CHANGES, "Update", "EventTime")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    # Timers need this state store; other streams of the session keep theirs.
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, _ROCKSDB)
    try:
        query = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(publish).start()
        query.awaitTermination()
    finally:
        spark.conf.set(_STORE, before)


def read_alerts(spark: SparkSession, path: str, max_silence: dt.timedelta) -> DataFrame:
    """All alerts as they stand: the newest change of each, without those that a late report removed."""
    changes = read_published(spark, path, _CHANGES + ", batch long")
    newest = changes.groupBy("station_id", "silent_since").agg(F.max_by(F.struct("resumed_at", "removed"), "batch").alias("now")).where("NOT now.removed")
    overdue = F.timestamp_micros(F.col("silent_since") + max_silence // dt.timedelta(microseconds=1))
    return newest.select("station_id", F.timestamp_micros("silent_since").alias("silent_since"), overdue.alias("overdue_at"), F.timestamp_micros("now.resumed_at").alias("resumed_at"))
