"""Lake jobs: table lifecycle, strict validation, partition rewrites, runs."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import velolake.plans.queries as Q
from velolake.functions import variants
from velolake.operators import merge, utilization
from velolake.operators.audits import file_layout
from velolake.operators.contract import with_verdict
from velolake.operators.stations import clean_stations
from velolake.operators.versions import newest_versions
from velolake.plans import jobs
from velolake.schemas import MASTER_COLUMNS, STAGING_COLUMNS, STAGING_SCHEMA, UPDATABLE_COLUMNS
from velolake.session import checkpoint_root, new_run_dir
from velolake.sources.feed import read_silver_files
from velolake.sources.tables import Lake
from tests.conftest import data_dir
from tests.frames import assert_same_rows, spark_rows


def _folder(name="sf0.01"):
    return os.path.join(data_dir(), name)


def _lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def test_append_to_missing_table_fails(spark, tmp_path):
    lake = _lake(spark, tmp_path)
    rows = jobs.silver_batch_rows(spark.read.parquet(f"{_folder()}/silver_batches.parquet"))
    with pytest.raises(FileNotFoundError):
        jobs.load_staging(lake, rows, "a")


def test_fractional_count_fails_and_appends_nothing(spark, tmp_path):
    lake = _lake(spark, tmp_path)
    lake.create_tables(("staging",))
    files = spark.read.parquet(f"{_folder()}/silver_batches.parquet")
    broken = files.withColumn("free_bikes", F.when(F.col("station_id") == F.col("station_id"), F.lit(2.5)))
    with pytest.raises(Exception, match="fractional"):
        jobs.load_staging(lake, jobs.silver_batch_rows(broken), "a")
    assert lake.read("staging").isEmpty()


def test_positional_append_takes_declared_types(spark, tmp_path):
    lake = _lake(spark, tmp_path)
    lake.create_tables(("staging",))
    rows = jobs.silver_batch_rows(spark.read.parquet(f"{_folder()}/silver_batches.parquet"))
    renamed = rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])
    jobs.load_staging(lake, renamed.toDF(*STAGING_COLUMNS), "a")
    assert lake.read("staging").count() == rows.count()


def test_strict_mode_fails_before_any_write(spark, tmp_path):
    lake = _lake(spark, tmp_path)
    docs = spark.read.parquet(f"{_folder()}/feed_docs.parquet")
    with pytest.raises(jobs.ContractError):
        jobs.land_bronze(lake, docs, Q.FEED_CONTRACT, on_error="fail")
    assert not os.path.exists(lake.path("bronze"))


def test_no_accepted_snapshot_fails_before_any_write(spark, tmp_path):
    lake = _lake(spark, tmp_path)
    docs = spark.read.parquet(f"{_folder()}/feed_docs.parquet").withColumn("body", F.lit("{}"))
    with pytest.raises(jobs.NoSnapshotError):
        jobs.weekly_run(lake, docs, Q.FEED_CONTRACT, dt.date(2025, 3, 31))
    assert not os.path.exists(lake.root)


def test_merge_rewrites_only_affected_dates(spark, tmp_path):
    lake = _lake(spark, tmp_path)
    master = spark.read.parquet(f"{_folder()}/station_master.parquet")
    staging = spark.read.parquet(f"{_folder()}/station_staging.parquet")
    one_day = staging.filter(F.to_date("timestamp") == F.lit("2025-03-03").cast("date"))
    jobs.bootstrap_lake(lake, one_day, master)
    before = {p: os.path.getmtime(p) for p in glob.glob(lake.path("master") + "/event_date=*/*.parquet")}
    jobs.merge_master(lake, jobs.affected_dates(one_day))
    after = {p: os.path.getmtime(p) for p in glob.glob(lake.path("master") + "/event_date=*/*.parquet")}
    untouched = {p: t for p, t in before.items() if "event_date=2025-03-03" not in p}
    assert untouched and all(after.get(p) == t for p, t in untouched.items())
    expected = merge.upsert(master, one_day)
    assert_same_rows(spark_rows(lake.read("master").select(*MASTER_COLUMNS)), spark_rows(expected), "master")


def test_merge_deals_one_date_into_many_ranges(spark, tmp_path):
    values = {"timestamp": "timestamp'2025-03-01 10:00:00'", "snapshot_time": "timestamp'2025-03-01 11:00:00'", "station_id": "cast(id as string)"}
    staged = spark.range(3000).selectExpr(*(f"{values.get(f.name, 'null')} AS {f.name}" for f in STAGING_SCHEMA.fields))
    lake = jobs.bootstrap_lake(Lake(spark, str(tmp_path)), staged)
    # Tasks as full as on a large table, where ranges are not put together.
    full = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64b", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    before = {key: spark.conf.get(key) for key in full}
    try:
        for key, value in full.items():
            spark.conf.set(key, value)
        jobs.merge_master(lake)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert lake.read("master").count() == 3000
    assert len(glob.glob(f"{tmp_path}/master/event_date=2025-03-01/*.parquet")) > 200


def test_history_rerun_replaces_its_own_output(spark, tmp_path):
    lake = _lake(spark, tmp_path)
    checked = with_verdict(spark.read.parquet(f"{_folder()}/feed_docs.parquet"), Q.FEED_CONTRACT)
    first = jobs.transform_silver(lake, checked.filter("accepted"), "20250331_100000").count()
    second = jobs.transform_silver(lake, checked.filter("accepted"), "20250331_100000").count()
    assert first == second
    assert spark.read.parquet(lake.path("silver/history")).count() == first
    assert spark.read.parquet(lake.path("silver/latest")).count() == first


def _expected_run_gold(spark, folder, latest_only):
    docs = spark.read.parquet(f"{folder}/feed_docs.parquet")
    checked = with_verdict(docs, Q.FEED_CONTRACT)
    chosen = jobs.latest_accepted(checked) if latest_only else checked.filter("accepted")
    staging = spark.read.parquet(f"{folder}/station_staging.parquet").select(*STAGING_COLUMNS)
    new_staging = staging.unionByName(clean_stations(chosen))
    master = merge.upsert(spark.read.parquet(f"{folder}/station_master.parquet"), new_staging)
    return utilization.station_utilization_weekly(master, dt.date(2025, 3, 31))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_end_to_end_run(spark, name):
    folder = _folder(name)
    assert_same_rows(
        spark_rows(Q.lake_end_to_end(spark, folder)),
        spark_rows(_expected_run_gold(spark, folder, latest_only=False)),
        "end to end",
    )


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_weekly_run_latest_only(spark, name):
    folder = _folder(name)
    assert_same_rows(
        spark_rows(Q.weekly_run_latest_only(spark, folder)),
        spark_rows(_expected_run_gold(spark, folder, latest_only=True)),
        "weekly run",
    )


def test_staging_layout_partitions_by_date(spark):
    out = Q.staging_day_layout(spark, _folder())
    assert out.filter(F.col("event_date") != F.to_date("timestamp")).isEmpty()
    assert out.count() == pq.ParquetFile(f"{_folder()}/station_staging.parquet").metadata.num_rows


def test_only_the_exact_latest_copy_is_skipped(spark):
    files = spark.read.parquet(f"{_folder()}/silver_batches.parquet")
    elsewhere = files.withColumn("file_name", F.lit("station-feed/history/latest_data.parquet"))
    assert jobs.silver_batch_rows(elsewhere).count() == files.count()
    assert jobs.silver_batch_rows(files.withColumn("file_name", F.lit("station-feed/latest_data.parquet"))).isEmpty()


def test_run_with_every_document_rejected_finishes(spark, tmp_path):
    lake = _lake(spark, tmp_path)
    docs = spark.read.parquet(f"{_folder()}/feed_docs.parquet").withColumn("body", F.lit("{}"))
    gold = jobs.lake_run(lake, docs, Q.FEED_CONTRACT, dt.date(2025, 3, 31))
    assert gold.isEmpty() and lake.read("staging").isEmpty()
    assert lake.read("quarantine").count() == docs.count()


def test_repeated_run_stages_its_rows_once(spark, tmp_path):
    lake = _lake(spark, tmp_path)
    docs = spark.read.parquet(f"{_folder('sf0.001')}/feed_docs.parquet")
    counts = []
    for _ in range(2):
        jobs.lake_run(lake, docs, Q.FEED_CONTRACT, dt.date(2025, 3, 31), stamp="20250331_100000")
        counts.append([lake.read(t).count() for t in ("bronze", "quarantine", "staging", "master")])
    assert counts[0] == counts[1] and counts[0][2] > 0


def test_published_files_stay_in_station_order(spark, tmp_path):
    lake = _lake(spark, tmp_path)
    lake.create_tables(("master",))
    master = spark.read.parquet(f"{_folder()}/station_master.parquet").repartition(7)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    try:
        lake.overwrite_partitions("master", master)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    for path in glob.glob(lake.path("master") + "/event_date=*/*.parquet"):
        rows = pq.ParquetFile(path).read(["station_id", "timestamp"]).to_pandas()
        assert rows.equals(rows.sort_values(["station_id", "timestamp"], ignore_index=True))


def test_bodies_are_not_shuffled(spark, tmp_path):
    lake = _lake(spark, tmp_path)
    docs = spark.read.parquet(f"{_folder()}/feed_docs.parquet").select(*jobs.DOCUMENT_COLUMNS)
    assert "Exchange" not in lake._laid_out("bronze", docs, "a")._jdf.queryExecution().executedPlan().toString()


def test_checked_documents_are_read_a_few_at_a_time(spark):
    # Bodies made up for the test: 190 KB each that hardly compress, all in one task.
    body = "array_join(transform(sequence(1, 3000), i -> sha2(concat(id, '-', i), 256)), '') AS body"
    docs = spark.range(0, 100, 1, 1).selectExpr("'a' AS source", "cast(id AS string) AS snapshot_name", "timestamp'2025-03-01 10:00:00' AS fetched_at", body)
    with jobs.checked_documents(docs, Q.FEED_CONTRACT) as checked:
        per_task = checked.groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    assert per_task[0] == 100 and per_task[1] <= 50


def test_weekly_merges_keep_files_apart_by_station(spark, sf0001):
    """Many small ranges, so that dates are spread over several files."""
    partitions = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lake = jobs.bootstrap_lake(Lake(spark, new_run_dir(spark, "layout")), master=spark.read.parquet(f"{sf0001}/station_master.parquet"))
    jobs.merge_weekly(lake, spark.read.parquet(f"{sf0001}/station_staging.parquet"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", partitions)
    found = file_layout(lake.read("master")).collect()
    assert all(r.clustered and r.files * r.min_file_rows <= r.rows <= r.files * r.max_file_rows for r in found)
    assert max(r.files for r in found) > 1
    master = Q.master_upsert(spark, sf0001)
    expected = master.groupBy(F.to_date("timestamp")).agg(F.count("*"), F.min("station_id"), F.max("station_id"))
    assert sorted((r.event_date, r.rows, r.first_station_id, r.last_station_id) for r in found) == sorted(map(tuple, expected.collect()))


def test_a_merge_shuffles_once(spark, sf0001, monkeypatch):
    """Rows go straight into the ranges in which master keeps them."""
    lake, merged = jobs.bootstrap_lake(Lake(spark, new_run_dir(spark, "merge")), *(spark.read.parquet(f"{sf0001}/station_{t}.parquet") for t in ("staging", "master"))), []
    monkeypatch.setattr(Lake, "overwrite_partitions", lambda self, name, rows, **named: merged.append(rows))
    jobs.merge_master(lake)
    assert merged[0]._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_weekly_merges_give_the_newest_counts(spark, sf0001):
    master, staging = (spark.read.parquet(f"{sf0001}/station_{t}.parquet") for t in ("master", "staging"))
    lake = jobs.bootstrap_lake(Lake(spark, new_run_dir(spark, "weekly")), master=master)
    jobs.merge_weekly(lake, staging)
    columns = ["station_id", "timestamp", *UPDATABLE_COLUMNS]
    assert_same_rows(spark_rows(lake.read("master").select(*columns)), spark_rows(merge.merge_winners(master, newest_versions(staging)).select(*columns)), "counts")


def test_silver_records_how_many_entries_it_dropped(spark, tmp_path):
    folder, lake = _folder(), _lake(spark, tmp_path)
    checked = with_verdict(spark.read.parquet(f"{folder}/feed_docs.parquet"), Q.FEED_CONTRACT)
    jobs.transform_silver(lake, checked.filter("accepted"), "some")
    jobs.transform_silver(lake, checked.filter("doc IS NULL AND accepted"), "none")
    report = Q.dropped_station_rows_report(spark, folder).selectExpr("sum(entries)", "sum(entries - kept)").first()
    counted = spark.read.parquet(f"{lake.root}/_metrics/silver")
    found = {row.run_id: (row.entries, row.dropped) for row in counted.collect()}
    assert found == {"some": tuple(report), "none": (0, 0)}


@pytest.mark.parametrize("run", [jobs.lake_run, jobs.weekly_run])
def test_a_run_parses_each_body_once_and_keeps_it_once(spark, tmp_path, monkeypatch, run):
    lake, parse, parses = _lake(spark, tmp_path), variants.with_document, []
    monkeypatch.setattr(variants, "with_document", lambda *args, **named: parses.append(args) or parse(*args, **named))
    docs = spark.read.parquet(f"{_folder('sf0.001')}/feed_docs.parquet")
    run(lake, docs, Q.FEED_CONTRACT, dt.date(2025, 3, 31), stamp="20250331_100000")
    assert len(parses) == 1
    assert not glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/velolake-runs/checked-*")
    kept = [p for p in glob.glob(f"{lake.root}/**/*.parquet", recursive=True) if "body" in pq.read_schema(p).names]
    assert kept and all("/bronze/" in p or "/quarantine/" in p for p in kept)


def test_silver_files_of_many_schemas_are_read_together(spark, tmp_path):
    for i in range(12):
        count = F.lit(i).cast("double" if i % 3 else "bigint")
        rows = spark.range(1).select(count.alias("free_bikes"), *([F.lit("x").alias("extra")] if i % 4 == 0 else []))
        rows.coalesce(1).write.parquet(str(tmp_path / f"run-{i}"))
    found = read_silver_files(spark, str(tmp_path))
    assert sorted(r.free_bikes for r in found.collect()) == [float(i) for i in range(12)]
    assert found.where("extra = 'x'").count() == 3 and found.select("file_name").distinct().count() == 12
