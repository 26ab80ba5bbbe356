"""Links between station ids against a comparison of all pairs."""

import datetime as dt
import math
import random
import re

from tests.frames import assert_same_rows, spark_rows
from velolake.operators.identity import identity_links


def words(name):
    return set(re.findall(r"[^\W_]+", (name or "").lower()))


def metres(a, b):
    p, q, across = math.radians(a[0]), math.radians(b[0]), math.radians(b[1] - a[1])
    half = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(across / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(min(half, 1)))


def test_links_match_a_comparison_of_all_pairs(spark):
    # Stations made up for the test, crowded around three places, one of them on the date line.
    rng = random.Random(6)
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(n)
    names = ["Pier 4 & Main St", "PIER 4 - main st.", "Main St", "Größe/Élan", "GRÖSSE élan", "...", None, "Élan 12", "élan  größe"]
    rows = []
    for i in range(150):
        latitude, longitude = rng.choice([(40.7, -74.0), (0.0, 179.9999), (-64.5, 12.0)])
        first = rng.randint(0, 20)
        longitude += rng.uniform(-4e-4, 4e-4)
        rows.append((f"s{i}", rng.choice(names), latitude + rng.uniform(-4e-4, 4e-4), longitude - 360 * (longitude > 180), day(first), day(first + rng.randint(0, 9))))
    rows.append(("nowhere", names[0], None, None, day(0), day(1)))
    want = []
    for old, name, *at, _, last in rows[:-1]:
        for new, other, *there, first, _ in rows[:-1]:
            both, either = words(name) & words(other), words(name) | words(other)
            if last < first and metres(at, there) <= 50 and both and len(both) / len(either) >= 0.5:
                want.append((old, new, round(metres(at, there), 3), len(both) / len(either)))
    found = identity_links(spark.createDataFrame(rows, "station_id string, name string, latitude double, longitude double, first_seen timestamp, last_seen timestamp"))
    assert len(want) > 50
    assert_same_rows([(a, b, round(d, 3), s) for a, b, d, s in spark_rows(found)], want, "links")
