"""Alerts from a stream in several batches, with late reports and restarts, against a sort of all reports."""

import datetime as dt
import random

import numpy as np
import pytest
from velolake.streaming.silences import  silences

BASE, HOUR = dt.datetime(2025, 1, 1), dt.timedelta(hours=1)
SCHEMA = "station_id string, timestamp timestamp"


def expected(reports, longest):
    """Silences between neighbouring reports of a station, and after its last one up to the newest of all."""
    known = {(s, t) for s, t in reports if s and t}
    now = max(t for _, t in known)
    for station in {s for s, _ in known}:
        times = sorted(t for s, t in known if s == station)
        for since, resumed in zip(times, [*times[1:], None]):
            if (resumed or now) - since > longest:
                yield station, since, since + longest, resumed


def test_silences_after_new_reports_equal_those_of_all():
    rng = random.Random(1)
    for _ in range(300):
        times = rng.sample(range(300), 30)
        known, new = np.unique(times[:15]), np.array(times[15:])
        gaps = np.diff(known) > 10
        found = silences(new, known[0], known[-1], known[:-1][gaps], known[1:][gaps], 10)
        every = np.unique(times)
        wide = np.diff(every) > 10
        assert [x.tolist() for x in found] == [every[:-1][wide].tolist(), every[1:][wide].tolist()]
