"""Epoch times, station episodes and forecasts on small rows made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

import velolake.plans.queries as Q
from tests.conftest import data_dir
from tests.frames import assert_same_rows, spark_rows
from velolake.functions.cleaning import epoch_time
from velolake.operators.usage import availability_forecast, state_episodes
from velolake.operators.utilization import station_utilization_weekly

T0 = dt.datetime(2025, 1, 1, 22)


@pytest.mark.parametrize(
    "unit, number, micros",
    [
        ("s", "1742773661", 1742773661000000),
        ("s", "1742773661.1234569", 1742773661123456),
        ("ms", "1742773661123.9999", 1742773661123999),
        ("us", "1742773661123456.9", 1742773661123456),
        ("ns", "1742773661123456999", 1742773661123456),
        ("s", "4102444800", 4102444800000000),
        ("s", "946684799", None),
        ("s", "1" + "0" * 60, None),
        ("s", "-5", None),
        ("ns", "9223372036854775807", None),
        ("s", '"1742773661"', None),
        ("s", "null", None),
    ],
)
def test_epoch_times_are_exact_to_the_microsecond(spark, unit, number, micros):
    row = spark.createDataFrame([(number,)], "n string").select(epoch_time(F.parse_json("n"), unit).alias("t"))
    ts, outcome = row.select(F.unix_micros("t.ts"), "t.outcome").first()
    assert (ts if outcome == "ok" else None) == micros


def test_stations_are_cleaned_by_their_epoch_time(spark):
    """Against the accepted bodies, read with the standard library."""
    folder = os.path.join(data_dir(), "sf0.01")
    expected = []
    for doc in Q.bronze_ingest(spark, folder).collect():
        for st in json.loads(doc.body)["network"]["stations"]:
            seconds = (st.get("extra") or {}).get("last_updated")
            if isinstance(seconds, int):
                expected.append((st["id"], dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds), doc.fetched_at))
    assert expected
    assert_same_rows(spark_rows(Q.silver_epoch_times(spark, folder).select("station_id", "timestamp", "snapshot_time")), expected)


def test_unknown_unit_fails():
    with pytest.raises(ValueError):
        epoch_time(None, "min")


def test_episodes_cross_midnight_and_skip_missing_counts(spark):
    bikes = [0, 0, None, 0, 3, 0, 2, 0]
    rows = [("a", T0 + dt.timedelta(hours=i), b, 5) for i, b in enumerate(bikes)]
    rows += [("b", T0 + dt.timedelta(days=i), 0, 5) for i in range(4)] + [("b", T0 + dt.timedelta(days=9), 1, 5)]
    table = spark.createDataFrame(rows, "station_id string, timestamp timestamp, free_bikes long, empty_slots long")
    hour = lambda i: T0 + dt.timedelta(hours=i)
    expected = [
        ("a", "empty", hour(0), hour(4), 3, 4 * 3600),
        ("a", "empty", hour(5), hour(6), 1, 3600),
        ("a", "empty", hour(7), None, 1, None),
        ("b", "empty", T0, T0 + dt.timedelta(days=9), 4, 9 * 86400),
    ]
    assert_same_rows(spark_rows(state_episodes(table)), expected)
    assert state_episodes(table.limit(0)).isEmpty()


def test_forecast_beats_the_stations_mean_and_reads_nothing_later(spark):
    master = spark.read.parquet(os.path.join(data_dir(), "sf0.01", "station_master.parquet"))
    cutoff = dt.datetime(2025, 3, 3)
    forecast = availability_forecast(master, cutoff).cache()
    before = master.filter(F.col("timestamp") < F.lit(cutoff))
    assert forecast.count() == 168 * before.filter("free_bikes IS NOT NULL").select("station_id").distinct().count()
    assert forecast.filter("expected_free_bikes IS NULL OR expected_free_bikes < 0").isEmpty()
    assert_same_rows(spark_rows(forecast), spark_rows(availability_forecast(before, cutoff)))
    seen = master.withColumn("hour_start", F.date_trunc("hour", "timestamp")).join(forecast, ["station_id", "hour_start"])
    seen = seen.join(before.groupBy("station_id").agg(F.avg("free_bikes").alias("mean")), "station_id")
    error, plain = seen.agg(F.avg(F.abs(F.col("free_bikes") - F.col("expected_free_bikes"))), F.avg(F.abs(F.col("free_bikes") - F.col("mean")))).first()
    assert error <= 0.75 * plain


def test_report_date_defaults_to_today(spark):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [("new", "n", now, 0, 1), ("old", "n", now - dt.timedelta(days=30), 0, 1)]
    table = spark.createDataFrame(rows, "station_id string, network_id string, timestamp timestamp, free_bikes long, empty_slots long")
    assert [r.station_id for r in station_utilization_weekly(table).collect()] == ["new"]
