"""Changes of a station's docks against a search that tries every split of the observations themselves."""

import datetime as dt
import random
from fractions import Fraction

from tests.frames import assert_same_rows, spark_rows
from velolake.operators.capacity import capacity_changes, daily_docks

START = dt.date(2025, 1, 1)


def squares(docks):
    return sum(Fraction(d) ** 2 for d in docks) - Fraction(sum(docks)) ** 2 / len(docks)


def search(rows):
    """The days that part (day, docks) rows, best split first on each side."""
    days = sorted({day for day, _ in rows})
    if len(days) < 14:
        return []
    sides = lambda day: ([d for at, d in rows if at < day], [d for at, d in rows if at >= day])
    best = min(days[7:-6], key=lambda day: (sum(map(squares, sides(day))), day))
    before, after = (Fraction(sum(x), len(x)) for x in sides(best))
    if abs(after - before) < 5:
        return []
    return [*search([r for r in rows if r[0] < best]), best, *search([r for r in rows if r[0] >= best])]


def test_changes_match_a_search_over_all_observations(spark):
    # Observations made up for the test: stations of several sizes, one rebuilt twice, one with too few days.
    rng = random.Random(8)
    plans = {"steady": [30] * 60, "grown": [20] * 25 + [32] * 40, "twice": [20] * 20 + [35] * 15 + [26] * 20, "short": [9] * 6 + [40] * 7, "even": [10] * 7 + [15] * 7, "late": [10] * 30 + [40] * 6}
    rows = []
    for station, sizes in plans.items():
        for i, size in enumerate(sizes):
            for _ in range(rng.randint(0 if station == "twice" else 1, 3)):
                bikes = rng.randint(0, size)
                noise = 0 if station == "even" else rng.randint(-2, 2)
                rows.append((station, dt.datetime.combine(START + dt.timedelta(i), dt.time(rng.randint(0, 23))), bikes, max(size + noise - bikes, 0)))
            rows.append((station, dt.datetime.combine(START + dt.timedelta(i), dt.time(1)), *rng.choice([(0, 0), (None, 900), (900, None)])))
    found = capacity_changes(daily_docks(spark.createDataFrame(rows, "station_id string, timestamp timestamp, free_bikes long, empty_slots long").repartition(3)))

    want = []
    for station in plans:
        seen = [(t.date(), b + e) for s, t, b, e in rows if s == station and None not in (b, e) and (b, e) != (0, 0)]
        days = search(seen)
        bounds = [dt.date.min, *days, dt.date.max]
        means = [float(Fraction(sum(part), len(part))) for a, b in zip(bounds, bounds[1:]) for part in [[d for day, d in seen if a <= day < b]]]
        want += [(station, day, means[i], means[i + 1]) for i, day in enumerate(days)]
    assert {s for s, *_ in want} >= {"grown", "twice", "even"}
    assert_same_rows(spark_rows(found), want, "changes")
