"""The lake's named queries, each a function of ``(spark, folder)``.

``folder`` holds the input tables as ``<name>.parquet``: ``feed_docs``
(landed documents), ``feed_endpoints``, ``silver_batches`` (silver files
waiting to be loaded), ``station_staging`` and ``station_master``. Reports
return a DataFrame; jobs write their tables into a fresh run folder below
the session's shared checkpoint folder and return what they wrote, read
back. Every query reads whole tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.operators import asof, audits, feeds, history, layout, merge, rebalancing, sketches, stations, usage, utilization
from velolake.operators.contract import (
    FeedContract,
    contract_violations,
    format_violations,
    violation_summary,
    with_verdict,
)
from velolake.operators.versions import newest_versions
from velolake.plans import jobs
from velolake.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, MASTER_COLUMNS, STAGING_COLUMNS, STAGING_SCHEMA
from velolake.session import configure, new_run_dir
from velolake.sources.tables import Lake, read_table, table_bytes
from velolake.streaming import silences

# The deployment's feed contract: the network served is "gotham-wheels",
# whose reported name contains "Gotham Wheels"; every other rule is the
# contract's default.
FEED_CONTRACT = FeedContract(network_id_pattern="^gotham-wheels$", network_name_pattern="Gotham Wheels")

# Report dates of the scheduled runs the queries reproduce.
GOLD_AS_OF = dt.date(2025, 3, 10)
RUN_AS_OF = dt.date(2025, 3, 31)
FORECAST_FROM = dt.datetime(2025, 3, 3)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    table = read_table(configure(spark), folder, name)
    configure(spark, table_bytes(spark, folder, name))
    return table


def _run_lake(spark: SparkSession, name: str) -> Lake:
    configure(spark)
    return Lake(spark, new_run_dir(spark, name))


def _bootstrapped(spark: SparkSession, folder: str, name: str) -> Lake:
    lake = _run_lake(spark, name)
    return jobs.bootstrap_lake(
        lake, _table(spark, folder, "station_staging"), _table(spark, folder, "station_master")
    )


# -- feed documents ----------------------------------------------------------


def feed_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every contract violation of every landed document, with its path."""
    return contract_violations(_table(spark, folder, "feed_docs"), FEED_CONTRACT)


def contract_violation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Violations and rejected documents per source, fetch date and rule."""
    return violation_summary(_table(spark, folder, "feed_docs"), FEED_CONTRACT)


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Land the documents; return the rejected ones as quarantined."""
    lake = _run_lake(spark, "feed_quarantine")
    jobs.land_bronze(lake, _table(spark, folder, "feed_docs"), FEED_CONTRACT, on_error="quarantine")
    return lake.read("quarantine").drop("fetch_date", "load_id")


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the documents; return the accepted ones as stored in bronze."""
    lake = _run_lake(spark, "bronze_ingest")
    jobs.land_bronze(lake, _table(spark, folder, "feed_docs"), FEED_CONTRACT, on_error="quarantine")
    return lake.read("bronze").select(*BRONZE_SCHEMA.fieldNames())


def feed_format_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Station times that are not RFC 3339 and links without a URI scheme."""
    return format_violations(_table(spark, folder, "feed_docs"))


def feed_contract_profile(spark: SparkSession, folder: str) -> DataFrame:
    """What all documents really send, path by path, and where the contract does not fit it."""
    return jobs.profile_feed(_table(spark, folder, "feed_docs"), FEED_CONTRACT)


def latest_snapshot_per_source(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.latest_snapshot_per_source(_table(spark, folder, "feed_docs"))


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.duplicate_landings(_table(spark, folder, "feed_docs"))


def feed_landing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.landing_gaps(_table(spark, folder, "feed_endpoints"), _table(spark, folder, "feed_docs"))


def network_document_counts(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.network_document_counts(_table(spark, folder, "feed_docs"), FEED_CONTRACT)


def unknown_feed_keys(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.unknown_keys(_table(spark, folder, "feed_docs"))


def poll_targets(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.poll_targets(_table(spark, folder, "feed_endpoints"))


def station_directory(spark: SparkSession, folder: str) -> DataFrame:
    checked = with_verdict(_table(spark, folder, "feed_docs"), FEED_CONTRACT)
    return feeds.station_directory(checked.filter("accepted"))


# -- station entries and silver ---------------------------------------------


def flatten_station_entries(spark: SparkSession, folder: str) -> DataFrame:
    return stations.station_entries(_table(spark, folder, "feed_docs"))


def station_time_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return stations.station_times(_table(spark, folder, "feed_docs"))


def station_value_coercion(spark: SparkSession, folder: str) -> DataFrame:
    return stations.station_values(_table(spark, folder, "feed_docs"))


def dropped_station_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    checked = with_verdict(_table(spark, folder, "feed_docs"), FEED_CONTRACT)
    return stations.dropped_entry_counts(checked.filter("accepted"))


def silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every accepted document; write and return the silver batch."""
    lake = _run_lake(spark, "silver_clean")
    checked = with_verdict(_table(spark, folder, "feed_docs"), FEED_CONTRACT)
    return jobs.transform_silver(lake, checked.filter("accepted")).select(*STAGING_COLUMNS)


def silver_latest_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Clean only the newest accepted snapshot, as the weekly transform."""
    lake = _run_lake(spark, "silver_latest_transform")
    checked = with_verdict(_table(spark, folder, "feed_docs"), FEED_CONTRACT)
    return jobs.transform_latest_silver(lake, checked).select(*STAGING_COLUMNS)


def silver_epoch_times(spark: SparkSession, folder: str, field: str = "extra.last_updated", unit: str = "s") -> DataFrame:
    """Clean every accepted document by a time that its stations give as a number."""
    checked = with_verdict(_table(spark, folder, "feed_docs"), FEED_CONTRACT)
    return stations.clean_stations(checked.filter("accepted"), epoch=(field, unit))


def staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the waiting silver files to a staging table, each batch once."""
    lake = _run_lake(spark, "staging_load")
    lake.create_tables(("staging",))
    jobs.load_staging(lake, jobs.silver_batch_rows(_table(spark, folder, "silver_batches")), jobs.run_stamp())
    return lake.read("staging").select(*STAGING_COLUMNS)


# -- staging and master ------------------------------------------------------


def staging_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    return newest_versions(_table(spark, folder, "station_staging"))


def staging_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_audit(_table(spark, folder, "station_staging"))


def stale_reports(spark: SparkSession, folder: str) -> DataFrame:
    return audits.stale_reports(_table(spark, folder, "station_staging"))


def station_coordinate_drift(spark: SparkSession, folder: str) -> DataFrame:
    return audits.coordinate_drift(_table(spark, folder, "station_staging"))


def staging_coordinate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return audits.coordinate_outliers(_table(spark, folder, "station_staging"))


def network_name_history(spark: SparkSession, folder: str) -> DataFrame:
    return audits.network_name_history(_table(spark, folder, "station_staging"))


def silver_already_staged(spark: SparkSession, folder: str) -> DataFrame:
    return audits.already_staged(_table(spark, folder, "silver_batches"), _table(spark, folder, "station_staging"))


def silver_load_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Per waiting silver file: skipped copy, failing counts, missing keys."""
    return audits.silver_load_preflight(_table(spark, folder, "silver_batches"))


def staging_day_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite staging partitioned by observation date, sorted by station."""
    lake = _run_lake(spark, "staging_day_layout")
    lake.create_tables(("staging",))
    lake.overwrite_partitions("staging", _table(spark, folder, "station_staging").select(*STAGING_COLUMNS))
    return lake.read("staging").drop("load_id")


def merge_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    return merge.outcome_counts(_table(spark, folder, "station_master"), _table(spark, folder, "station_staging"))


def merge_change_preview(spark: SparkSession, folder: str) -> DataFrame:
    return merge.change_preview(_table(spark, folder, "station_master"), _table(spark, folder, "station_staging"))


def master_staging_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return merge.reconcile(_table(spark, folder, "station_master"), _table(spark, folder, "station_staging"))


def master_weekly_replay(spark: SparkSession, folder: str) -> DataFrame:
    return merge.weekly_replay(_table(spark, folder, "station_master"), _table(spark, folder, "station_staging"))


def master_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all of staging into a date-partitioned master; return it."""
    lake = _bootstrapped(spark, folder, "master_upsert")
    jobs.merge_master(lake, None)
    return lake.read("master").select(*MASTER_COLUMNS)


def station_partition_layout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How master's files lie after staging was merged week by week: one row per date."""
    lake = jobs.bootstrap_lake(_run_lake(spark, "station_partition_layout_audit"), master=_table(spark, folder, "station_master"))
    jobs.merge_weekly(lake, _table(spark, folder, "station_staging"))
    return audits.file_layout(lake.read("master"))


def master_map_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Master in files for queries by day and by map area: how many of them each day and map cell needs."""
    path = f"{new_run_dir(spark, 'master_map_layout')}/master"
    layout.write_along_curve(_table(spark, folder, "station_master"), path)
    return layout.files_read(spark.read.parquet(path))


def station_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    return audits.latest_status(_table(spark, folder, "station_master"))


def station_state_at(spark: SparkSession, folder: str, seconds: int = 3600) -> DataFrame:
    """Every station's last known status at each full hour, or other step of time."""
    columns = ["free_bikes", "empty_slots", "renting", "returning"]
    states = asof.states_on_grid(_table(spark, folder, "station_master"), "station_id", "timestamp", columns, seconds)
    age = F.unix_micros("moment") - F.unix_micros("timestamp")
    return states.select(
        "moment", "station_id", F.col("timestamp").alias("reported_at"), *columns, F.floor(age / 1_000_000).cast("long").alias("age_seconds")
    )


def master_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that merges gave an observation, and from when to when master held it."""
    return history.master_history(_table(spark, folder, "station_staging"))


def station_report_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return audits.report_gaps(_table(spark, folder, "station_master"))


def empty_full_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch in which a station stayed empty or full, and how long it lasted."""
    return usage.state_episodes(_table(spark, folder, "station_master"))


def station_usage_profile(spark: SparkSession, folder: str) -> DataFrame:
    return usage.usage_profile(_table(spark, folder, "station_master"))


def availability_forecast(spark: SparkSession, folder: str, cutoff=FORECAST_FROM) -> DataFrame:
    """Free bikes to expect per station and hour in the week from ``cutoff``."""
    return usage.availability_forecast(_table(spark, folder, "station_master"), cutoff)


def partition_day_stats(spark: SparkSession, folder: str) -> DataFrame:
    return audits.partition_day_stats(_table(spark, folder, "station_master"))


def heavy_hitter_stations(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitters(_table(spark, folder, "station_staging"))


def approx_station_count_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.station_count_per_day(_table(spark, folder, "station_staging"))


def station_churn_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Stations gained and lost per network and week, from one stored sketch for each."""
    path = f"{new_run_dir(spark, 'station_churn_weekly')}/station_weeks"
    sketches.station_weeks(_table(spark, folder, "station_master")).write.parquet(path)
    return sketches.weekly_churn(spark.read.parquet(path))


def availability_quantiles_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.availability_quantiles(_table(spark, folder, "station_master"))


# -- gold --------------------------------------------------------------------


def gold_weekly_utilization(
    spark: SparkSession, folder: str, as_of=GOLD_AS_OF, days: int = 7, threshold: float = 0.8
) -> DataFrame:
    """Replace gold with the weeks since the lookback cutoff; return it."""
    lake = _run_lake(spark, "gold_weekly_utilization")
    gold = utilization.station_utilization_weekly(_table(spark, folder, "station_master"), as_of, days, threshold)
    lake.replace("gold", gold)
    return lake.read("gold")


def rebalancing_sources(
    spark: SparkSession, folder: str, as_of=GOLD_AS_OF, days: int = 7, threshold: float = 0.8
) -> DataFrame:
    """For every frequently empty station, the nearest frequently full one to take bikes from."""
    master = _table(spark, folder, "station_master")
    path = f"{new_run_dir(spark, 'rebalancing_sources')}/stations"
    weekly = utilization.station_utilization_weekly(master, as_of, days, threshold)
    rebalancing.placed_stations(weekly, master).write.parquet(path)
    return rebalancing.nearest_sources(spark.read.parquet(path))


def gold_full_history(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Replace gold with every week in master; return it."""
    lake = _run_lake(spark, "gold_full_history")
    lake.replace("gold", utilization.weekly_utilization(_table(spark, folder, "station_master"), threshold))
    return lake.read("gold")


def staging_weekly_utilization(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    return utilization.weekly_utilization(newest_versions(_table(spark, folder, "station_staging")), threshold)


def station_week_sample_counts(spark: SparkSession, folder: str) -> DataFrame:
    return utilization.week_sample_counts(_table(spark, folder, "station_master"))


# -- composed runs -----------------------------------------------------------


def lake_end_to_end(spark: SparkSession, folder: str, as_of=RUN_AS_OF, days: int = 7, threshold: float = 0.8) -> DataFrame:
    """One run of all layers over the landed documents; returns gold."""
    lake = _bootstrapped(spark, folder, "lake_end_to_end")
    docs = _table(spark, folder, "feed_docs")
    return jobs.lake_run(lake, docs, FEED_CONTRACT, as_of, days, threshold, merge_all=True)


def weekly_run_latest_only(spark: SparkSession, folder: str, as_of=RUN_AS_OF, days: int = 7, threshold: float = 0.8) -> DataFrame:
    """The weekly run: newest accepted snapshot only; returns gold."""
    lake = _bootstrapped(spark, folder, "weekly_run_latest_only")
    docs = _table(spark, folder, "feed_docs")
    return jobs.weekly_run(lake, docs, FEED_CONTRACT, as_of, days, threshold, merge_all=True)


# -- streams -----------------------------------------------------------------
