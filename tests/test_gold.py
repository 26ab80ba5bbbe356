"""Weekly utilization on hand-made station-weeks."""

import datetime as dt

import pytest

from velolake.operators.utilization import station_utilization_weekly
from velolake.schemas import MASTER_SCHEMA
from tests.frames import assert_same_rows, spark_rows

AS_OF = dt.date(2024, 1, 29)
MONDAY = dt.datetime(2024, 1, 22)


def rows(counts, station="s"):
    return [
        ("net", "Net", station, 40.5, -74.0, MONDAY + dt.timedelta(hours=i), fb, es, "1", True, True, True, 0)
        for i, (fb, es) in enumerate(counts)
    ]


CASES = [
    ("exactly 80%", [(10, 0)] * 4 + [(5, 5)], (False, False, 9.0, 1.0)),
    ("above 80%", [(12, 0)] * 5 + [(6, 6)], (True, False, 11.0, 1.0)),
    ("one sample", [(0, 8)], (False, True, 0.0, 8.0)),
    ("out of service", [(0, 0)] * 2, (True, True, 0.0, 0.0)),
    ("null counts in the share only", [(0, 6)] * 4 + [(None, None)], (False, False, 0.0, 6.0)),
]


@pytest.mark.parametrize("label,counts,expected", CASES, ids=[c[0] for c in CASES])
def test_flags_and_means(spark, label, counts, expected):
    df = spark.createDataFrame(rows(counts), MASTER_SCHEMA)
    out = station_utilization_weekly(df, AS_OF)
    assert_same_rows(spark_rows(out), [("s", "net", MONDAY, *expected)], label)


@pytest.mark.parametrize(
    "when,week",
    [
        (dt.datetime(2024, 1, 21, 23, 59, 59, 999999), None),
        (dt.datetime(2024, 1, 22), dt.datetime(2024, 1, 22)),
        (dt.datetime(2024, 1, 28, 23, 59, 59), dt.datetime(2024, 1, 22)),
        (dt.datetime(2024, 1, 29), dt.datetime(2024, 1, 29)),
        (dt.datetime(2025, 1, 1), dt.datetime(2024, 12, 30)),
    ],
)
def test_week_and_cutoff(spark, when, week):
    row = ("net", "Net", "s", 40.5, -74.0, when, 1, 1, "1", True, True, True, 0)
    out = spark_rows(station_utilization_weekly(spark.createDataFrame([row], MASTER_SCHEMA), AS_OF).select("week_start"))
    assert out == ([] if week is None else [(week,)])
