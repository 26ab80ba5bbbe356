"""Physical plans keep the properties the jobs rely on at scale."""

import os
import re

from velolake.operators import stations, utilization
from velolake.operators.asof import states_on_grid
from velolake.operators.contract import with_verdict
from velolake.operators.versions import newest_versions
from velolake.plans import jobs
import velolake.plans.queries as Q
from velolake.sources.tables import Lake
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _folder():
    return os.path.join(data_dir(), "sf0.01")


def test_silver_is_one_stage_without_python(spark):
    docs = spark.read.parquet(f"{_folder()}/feed_docs.parquet")
    plan = _plan(stations.clean_stations(with_verdict(docs, Q.FEED_CONTRACT).filter("accepted")))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("parseJson") == 1


def test_gold_prunes_dates_and_pushes_the_cutoff(spark, tmp_path):
    lake = jobs.bootstrap_lake(Lake(spark, str(tmp_path / "lake")), master=spark.read.parquet(f"{_folder()}/station_master.parquet"))
    gold = utilization.station_utilization_weekly(lake.read("master"), "2025-03-10", date_column="event_date")
    plan = _plan(gold)
    assert re.search(r"PartitionFilters: \[[^\]]*event_date", plan)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(timestamp", plan)
    assert "ReadSchema: struct<network_id:string,station_id:string,timestamp:timestamp,free_bikes:bigint,empty_slots:bigint>" in plan


def test_newest_versions_combine_before_the_shuffle(spark):
    staging = spark.read.parquet(f"{_folder()}/station_staging.parquet")
    plan = _plan(newest_versions(staging))
    assert "partial_max" in plan
    assert plan.count("Exchange hashpartitioning(station_id") == 1


def test_gap_detection_collapses_copies_before_shuffling(spark):
    plan = _plan(Q.station_report_gaps(spark, _folder()))
    assert plan.count("FileScan") == 1
    assert "partial_count" in plan
    assert plan.count("Exchange") <= 3


def test_heavy_hitters_scan_once(spark):
    assert _plan(Q.heavy_hitter_stations(spark, _folder())).count("FileScan") == 1


def test_format_checks_parse_each_document_once(spark):
    plan = _plan(Q.feed_format_violations(spark, _folder()))
    assert plan.count("FileScan") == 1
    assert plan.count("parseJson") == 1


def test_duplicate_audit_does_not_join_by_key(spark):
    plan = _plan(Q.staging_duplicate_audit(spark, _folder()))
    assert "Join" not in plan


def test_steps_of_time_are_made_after_the_last_shuffle(spark, sf0001):
    """Moments are far more than reports, so no task may sort them or send them on."""
    master = spark.read.parquet(f"{sf0001}/station_master.parquet")
    plan = _plan(states_on_grid(master, "station_id", "timestamp", ["free_bikes"]))
    assert plan.index("Generate") < plan.index("Exchange")


def test_weekly_replay_shuffles_staging_once(spark):
    plan = _plan(Q.master_weekly_replay(spark, _folder()))
    assert plan.count("Exchange hashpartitioning") == 2  # staging and master
