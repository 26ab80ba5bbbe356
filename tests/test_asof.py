"""The as-of join and the hourly states against a search through all rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.frames import assert_same_rows, spark_rows
from velolake.operators.asof import as_of, states_on_grid

BASE = dt.datetime(2025, 1, 1)
SCHEMA = "station string, seen timestamp, bikes long"

# Times made up for the test: minutes over some days, some of them the same; "hub" has most rows.
minutes = st.one_of(st.none(), st.integers(0, 6000), st.sampled_from([0, 60, 1440, 2880]))
rows = st.lists(st.tuples(st.sampled_from(["hub", "hub", "hub", "b", None]), minutes, st.one_of(st.none(), st.integers(0, 9))), max_size=40)


def at(minute):
    return None if minute is None else BASE + dt.timedelta(minutes=minute)


def newest(known, station, moment):
    """The greatest (time, bikes) up to the moment, a missing number of bikes lowest."""
    found = [(t, b is not None, b) for s, t, b in known if s == station and None not in (s, t, moment) and t <= moment]
    return (lambda t, _, b: (t, b))(*max(found, key=lambda x: (x[0], x[1], x[2] or 0))) if found else (None, None)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows, rows)
def test_every_probe_finds_the_newest_row(spark, known, probes):
    known, probes = ([(s, at(m), b) for s, m, b in x] for x in (known, probes))
    left = spark.createDataFrame(probes, "station string, moment timestamp, latest_id long")
    found = as_of(left, spark.createDataFrame(known, SCHEMA), ["station"], "moment", "seen")
    want = [(s, m, b, *newest(known, s, m)) for s, m, b in probes]
    assert_same_rows(spark_rows(found.select("station", "moment", "latest_id", "latest.seen", "latest.bikes")), want, "as of")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows, st.sampled_from([900, 3600]))
def test_states_stand_at_every_step(spark, known, seconds):
    known = [(s, at(m), b) for s, m, b in known]
    last = max((t for s, t, _ in known if s and t), default=BASE - dt.timedelta(1))
    steps = [BASE + dt.timedelta(seconds=seconds * i) for i in range(400) if BASE + dt.timedelta(seconds=seconds * i) <= last]
    want = [(m, s, *newest(known, s, m)) for m in steps for s in ("hub", "b") if newest(known, s, m)[0]]
    found = states_on_grid(spark.createDataFrame(known, SCHEMA), "station", "seen", ["bikes"], seconds)
    assert_same_rows(spark_rows(found), want, "states")
