"""Upsert semantics on hand-made cases, merge laws, and the weekly replay."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from velolake.operators import merge
from velolake.operators.versions import newest_versions, rank_versions
from velolake.schemas import MASTER_COLUMNS, MASTER_SCHEMA, STAGING_SCHEMA
from tests.conftest import data_dir
from tests.frames import assert_same_rows, spark_rows

S1 = dt.datetime(2024, 1, 22, 10, 0)
S2 = dt.datetime(2024, 1, 22, 11, 0)
T = dt.datetime(2024, 1, 22, 9, 0)


def master_row(lat, free, station="k"):
    return ("net", "Net", station, lat, -74.0, T, free, 5, "1", True, True, True, 0)


def staged_row(snap, lat, free, station="k"):
    return (*master_row(lat, free, station), snap)


CASES = [
    ("insert the newest", [], [staged_row(S1, 40.5, 1), staged_row(S2, 40.6, 2)], [(40.6, 2)]),
    ("partial update", [master_row(40.5, 1)], [staged_row(S1, 40.5, 1), staged_row(S2, 40.6, 2)], [(40.5, 2)]),
    ("target only", [master_row(40.5, 1)], [], [(40.5, 1)]),
    ("loaded twice", [], [staged_row(S1, 40.5, 1), staged_row(S1, 40.5, 1)], [(40.5, 1)]),
    ("null overwrites", [master_row(40.5, 1)], [staged_row(S2, 40.6, None)], [(40.5, None)]),
    ("null is not backfilled", [master_row(None, 1)], [staged_row(S2, 40.6, 2)], [(None, 2)]),
    ("old snapshot arrives late", [master_row(40.6, 2)], [staged_row(S2, 40.6, 2), staged_row(S1, 40.5, 1)], [(40.6, 2)]),
    ("tie", [], [staged_row(S1, 40.5, 1), staged_row(S1, 40.5, 2)], [(40.5, 2)]),
    ("null station id", [master_row(40.5, 1, None)], [staged_row(S1, 40.5, 1, None)], [(40.5, 1), (40.5, 1)]),
]


@pytest.mark.parametrize("label,master_rows,staging_rows,expected", CASES, ids=[c[0] for c in CASES])
def test_merge_cases(spark, label, master_rows, staging_rows, expected):
    master = spark.createDataFrame(master_rows, MASTER_SCHEMA)
    staging = spark.createDataFrame(staging_rows, STAGING_SCHEMA)
    out = merge.upsert(master, staging).select("latitude", "free_bikes")
    assert_same_rows(spark_rows(out), expected, label)


def _tables(spark, name="sf0.01"):
    folder = os.path.join(data_dir(), name)
    return (
        spark.read.parquet(f"{folder}/station_master.parquet"),
        spark.read.parquet(f"{folder}/station_staging.parquet"),
    )


def test_merge_is_idempotent_and_order_free(spark):
    master, staging = _tables(spark)
    once = merge.upsert(master, staging)
    twice = merge.upsert(once, staging)
    assert_same_rows(spark_rows(twice), spark_rows(once), "rerun")
    shuffled = staging.unionAll(staging.limit(500)).repartition(7).sortWithinPartitions(F.rand(3))
    assert_same_rows(spark_rows(merge.upsert(master, shuffled)), spark_rows(once), "repeats and order")
    keys = once.groupBy("station_id", "timestamp").count().filter("count > 1")
    assert keys.isEmpty()


def test_affected_dates_merge_equals_full_merge(spark):
    master, staging = _tables(spark)
    full = merge.upsert(master, staging)
    dates = staging.select(F.to_date("timestamp").alias("d")).distinct()
    touched = master.join(dates, F.to_date(master["timestamp"]) == dates["d"], "left_semi")
    untouched = master.join(dates, F.to_date(master["timestamp"]) == dates["d"], "left_anti")
    partial = merge.upsert(touched, staging).unionByName(untouched)
    assert_same_rows(spark_rows(partial), spark_rows(full), "by dates")


def _brute_force_replay(master_pdf, staging_pdf):
    """Replays the weekly runs one by one with plain pandas."""
    import pandas as pd

    cols = list(MASTER_COLUMNS)
    cur = {(r.station_id, r.timestamp): r._asdict() for r in master_pdf[cols].itertuples(index=False)}
    snap = staging_pdf["snapshot_time"]
    weeks = sorted({(t - pd.Timedelta(days=t.weekday())).normalize() for t in snap})
    rest = [c for c in cols if c not in ("station_id", "timestamp")]

    def sort_key(row):
        vals = [row.snapshot_time] + [getattr(row, c) for c in rest]
        return tuple((not pd.isna(v), v if not pd.isna(v) else 0) for v in vals)

    for w in weeks:
        end = w + pd.Timedelta(days=7)
        seen = staging_pdf[staging_pdf["snapshot_time"] < end]
        best = {}
        for row in seen.itertuples(index=False):
            k = (row.station_id, row.timestamp)
            if k not in best or sort_key(row) > sort_key(best[k]):
                best[k] = row
        for k, row in best.items():
            if k in cur:
                for c in ("free_bikes", "empty_slots", "ebikes", "renting", "returning", "has_ebikes"):
                    cur[k][c] = getattr(row, c)
            else:
                cur[k] = {c: getattr(row, c) for c in cols}
    return [tuple(v[c] for c in cols) for v in cur.values()]


def test_weekly_replay_matches_brute_force(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    master_pdf = pq.read_table(f"{folder}/station_master.parquet").to_pandas()
    staging_pdf = pq.read_table(f"{folder}/station_staging.parquet").to_pandas()
    master, staging = _tables(spark, "sf0.001")
    expected = _brute_force_replay(master_pdf, staging_pdf)
    assert_same_rows(spark_rows(merge.weekly_replay(master, staging)), expected, "replay")


def test_newest_versions_pick_input_rows(spark):
    _, staging = _tables(spark)
    winners = newest_versions(staging)
    assert winners.exceptAll(staging).isEmpty()
    assert winners.count() == staging.select("station_id", "timestamp").distinct().count()


def test_rank_one_is_the_newest_version(spark):
    _, staging = _tables(spark)
    first = rank_versions(staging).filter("row_num = 1").drop("row_num")
    assert_same_rows(spark_rows(first), spark_rows(newest_versions(staging)), "rank 1")
