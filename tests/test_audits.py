"""Audits on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tests.frames import assert_same_rows, spark_rows
from velolake.operators.audits import duplicate_audit

DAY = [dt.datetime(2025, 1, day) for day in range(1, 5)]


def test_duplicate_audit_counts_missing_keys_and_loads(spark):
    rows = [
        ("a", DAY[0], 1, DAY[1]),
        ("a", DAY[0], 1, DAY[1]),
        ("a", DAY[0], 2, DAY[1]),
        (None, DAY[0], 1, DAY[1]),
        ("a", DAY[0], 1, DAY[2]),
        ("b", DAY[0], None, DAY[2]),
        (None, DAY[0], 1, DAY[2]),
        ("b", DAY[0], None, None),
        ("c", DAY[0], None, None),
    ]
    table = spark.createDataFrame(rows, "station_id string, timestamp timestamp, free_bikes long, snapshot_time timestamp")
    expected = [(DAY[1], 4, 1, 2, 0), (DAY[2], 3, 0, 3, 2), (None, 2, 0, 2, 0)]
    assert_same_rows(spark_rows(duplicate_audit(table)), expected)
    assert duplicate_audit(table.filter(F.lit(False))).isEmpty()
