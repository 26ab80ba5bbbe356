"""Polling endpoints on the executors, raw snapshot files, streaming landing."""

import datetime as dt
import json
import os

import pytest

import velolake.plans.queries as Q
from velolake.operators.feeds import poll_targets
from velolake.sources.feed import as_landed_documents, fetch_documents, read_snapshot_files
from tests.conftest import data_dir
from tests.frames import spark_rows
from tests.made_up_docs import valid_document


def test_fetch_file_endpoints(spark, tmp_path):
    # Made-up endpoints: two serve one local file, one is disabled, one is missing.
    body = json.dumps(valid_document())
    feed = tmp_path / "feed.json"
    feed.write_text(body)
    rows = [
        (1, "a", f" FILE://{feed} ", "gotham-wheels", True, None, dt.datetime(2025, 1, 1)),
        (2, "b", f"file://{feed}", None, True, None, dt.datetime(2025, 1, 1)),
        (3, "c", f"file://{feed}", None, False, None, dt.datetime(2025, 1, 1)),
        (4, "d", f"file://{tmp_path}/missing.json", None, True, None, dt.datetime(2025, 1, 1)),
    ]
    endpoints = spark.createDataFrame(
        rows, "endpoint_id bigint, source string, url string, network_id string, enabled boolean, poll_schedule string, added_at timestamp"
    )
    targets = spark_rows(poll_targets(endpoints))
    assert (f"file://{feed}", (1.0, 2.0), ("a", "b"), "gotham-wheels") in targets
    fetched = fetch_documents(endpoints, partitions=2).cache()
    assert fetched.filter("error IS NOT NULL").count() == 1
    landed = as_landed_documents(fetched)
    assert sorted(r.source for r in landed.collect()) == ["a", "b"]
    assert {r.body for r in landed.collect()} == {body}


def test_read_snapshot_files(spark, tmp_path):
    folder = os.path.join(data_dir(), "sf0.01")
    docs = spark.read.parquet(f"{folder}/feed_docs.parquet").collect()
    raw = tmp_path / "raw"
    raw.mkdir()
    for d in docs:
        name = d.snapshot_name.split("/")[-1]
        (raw / name).write_text(d.body, encoding="utf-8")
    back = read_snapshot_files(spark, str(raw), "primary").collect()
    assert sorted((r.snapshot_name, r.fetched_at, r.body) for r in back) == sorted(
        (d.snapshot_name, d.fetched_at.replace(tzinfo=None), d.body) for d in {(x.snapshot_name, x.body): x for x in docs}.values()
    )


def test_read_silver_files_by_glob(spark, tmp_path):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    from velolake.sources.feed import read_silver_files

    src = pq.read_table(os.path.join(data_dir(), "sf0.01", "silver_batches.parquet"))
    root = tmp_path / "silver"
    (root / "history").mkdir(parents=True)
    names = sorted(set(src.column("file_name").to_pylist()))[:3]
    for name in names:
        part = src.filter(pc.equal(src.column("file_name"), name))
        target = root / name.split("/", 1)[1]
        target.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(part.drop(["file_name"]), str(target))
    (root / "notes.txt").write_text("not a batch")
    files = read_silver_files(spark, str(root))
    got = {r.file_name: r.n for r in files.groupBy("file_name").count().withColumnRenamed("count", "n").collect()}
    expected = {name.split("/", 1)[1]: src.filter(pc.equal(src.column("file_name"), name)).num_rows for name in names}
    assert got == expected


def test_fetch_and_land(spark, tmp_path):
    from velolake.plans import jobs
    from velolake.sources.tables import Lake

    good = tmp_path / "good.json"
    good.write_text(json.dumps(valid_document()))
    bad = tmp_path / "bad.json"
    bad.write_text(json.dumps({"network": {}}))
    # Made-up endpoints pointing at local files.
    endpoints = spark.createDataFrame(
        [(1, "good", f"file://{good}", None, True, None, dt.datetime(2025, 1, 1)),
         (2, "bad", f"file://{bad}", None, True, None, dt.datetime(2025, 1, 1))],
        "endpoint_id bigint, source string, url string, network_id string, enabled boolean, poll_schedule string, added_at timestamp",
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    checked = jobs.fetch_and_land(lake, endpoints, Q.FEED_CONTRACT, stamp="20250101_000000")
    checked.unpersist()
    assert [r.source for r in lake.read("bronze").collect()] == ["good"]
    assert [r.source for r in lake.read("quarantine").collect()] == ["bad"]
