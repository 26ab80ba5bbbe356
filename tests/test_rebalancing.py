"""Sources of bikes for empty stations, on stations made up for the tests."""

import datetime as dt
import math
import random

import velolake.plans.queries as Q
from velolake.schemas import MASTER_SCHEMA

T0 = dt.datetime(2025, 3, 4, 12)


def distance(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(half))


def test_nearest_sources_match_brute_force(spark, tmp_path):
    rng = random.Random(4)
    rows, short, sources = [], {}, {}
    for i in range(400):
        network, station = rng.choice(["a", "a", "b", "no sources"]), f"s{i}"
        # Some stations are close together, some share a place, and some are at the edge or outside.
        spread = rng.choice([0.001, 0.02, 0.25])
        at = (40.65 + rng.uniform(-spread, spread), -74.0 + rng.uniform(-spread, spread))
        at = rng.choice([at] * 8 + [(40.9, -73.7), (40.4, -74.3), (0.0, 0.0), (None, None)])
        bikes, docks = rng.choice([(0, 5), (0, 5), (0, 0), (3, 4), (7, 0)])
        if network == "no sources" and docks == 0:
            continue
        rows.append((network, None, station, *at, T0, bikes, docks, None, None, None, None, None))
        rows.append((network, None, station, 40.5, -74.1, T0 - dt.timedelta(days=90), 1, 1, None, None, None, None, None))
        # The older position counts if the newest one is outside.
        at = at if at[0] else (40.5, -74.1)
        if (bikes == 0) != (docks == 0):
            (short if bikes == 0 else sources)[network, station] = at
    spark.createDataFrame(rows, MASTER_SCHEMA).write.parquet(str(tmp_path / "station_master.parquet"))
    found = {(r.network_id, r.station_id): r for r in Q.rebalancing_sources(spark, str(tmp_path)).collect()}
    assert found.keys() == short.keys()
    for key, at in short.items():
        away = {s: distance(at, there) for (n, s), there in sources.items() if n == key[0]}
        want = min((s for s in away if away[s] <= min(away.values()) + 0.001), default=None)
        assert found[key].source_station_id == want
        assert want is None or abs(found[key].distance_m - away[want]) < 1e-3 and found[key].source_avg_free_bikes == 7
