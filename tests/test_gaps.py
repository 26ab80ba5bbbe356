"""The bucketed gap detector equals a plain sort over each key's times."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from velolake.operators.gaps import max_gap
from tests.frames import assert_same_rows, spark_rows

BASE = dt.datetime(2025, 1, 1)

# Made-up observation times: offsets in minutes over about three weeks, so
# gaps fall both inside a day and across day boundaries; key "hub" gets
# many more rows than the others.
times = st.lists(st.integers(min_value=0, max_value=30_000), min_size=0, max_size=40)


def brute_force(rows):
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    out = []
    for k, ts in by_key.items():
        distinct = sorted(set(ts))
        best = None
        for a, b in zip(distinct, distinct[1:]):
            gap = int((b - a).total_seconds())
            if best is None or gap > best[0] or (gap == best[0] and a < best[1]):
                best = (gap, a)
        out.append((k, len(ts), len(distinct), best[0] if best else None, best[1] if best else None))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(hub=st.lists(st.integers(min_value=0, max_value=30_000), min_size=1, max_size=120), a=times, b=times)
def test_max_gap_matches_brute_force(spark, hub, a, b):
    rows = [("hub", BASE + dt.timedelta(minutes=m)) for m in hub]
    rows += [("a", BASE + dt.timedelta(minutes=m)) for m in a]
    rows += [("b", BASE + dt.timedelta(minutes=m)) for m in b + b[:3]]
    df = spark.createDataFrame(rows, "station_id string, timestamp timestamp")
    got = max_gap(df, ["station_id"], "timestamp").select("station_id", "rows", "times", "max_gap_seconds", "gap_start")
    assert_same_rows(spark_rows(got), brute_force(rows), "gaps")
