"""Jobs that move data through the lake's layers.

Each job reads from and writes to a :class:`velolake.sources.tables.Lake`:

* :func:`land_bronze`: validate documents, append accepted ones to bronze,
  quarantine the rest (or fail before any write in strict mode).
* :func:`transform_silver` / :func:`transform_latest_silver`: clean accepted
  documents into typed observations, written as the latest batch and as a
  history batch under a UTC run stamp.
* :func:`load_staging`: append silver batches to staging once each.
* :func:`merge_master`: upsert the newest staged versions into master,
  rewriting only the affected date partitions.
* :func:`publish_gold`: replace the weekly utilization report.
* :func:`weekly_run` and :func:`lake_run`: one scheduled run end to end.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolake.functions import cleaning as C
from velolake.functions.timecols import event_date, week_start
from velolake.operators import profile
from velolake.operators.contract import FeedContract, quarantine_rows, with_verdict
from velolake.operators.merge import candidates, settle
from velolake.operators.stations import clean_stations
from velolake.operators.utilization import station_utilization_weekly, weekly_utilization
from velolake.schemas import MASTER_COLUMNS, OBSERVATION_KEY, STAGING_COLUMNS, STAGING_SCHEMA
from velolake.session import new_run_dir
from velolake.sources import feed
from velolake.sources.tables import Lake, path_exists, remove_own_folder

# Name of the silver file that repeats the newest history batch.
SILVER_LATEST_NAME = "station-feed/latest_data.parquet"


DOCUMENT_COLUMNS = ["source", "snapshot_name", "fetched_at", "body"]

# Row groups of about 4 MB, with their size checked after every document, as a task can't read less than one.
SMALL_ROW_GROUPS = {"parquet.block.size": 4 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


class ContractError(ValueError):
    """Raised in strict mode when a document breaks the feed contract."""


class NoSnapshotError(ValueError):
    """Raised when a transform finds no accepted snapshot to work on."""


def run_stamp(at: dt.datetime | None = None) -> str:
    """UTC run stamp ``yyyyMMdd_HHmmss`` of ``at`` (default: now)."""
    at = at or dt.datetime.now(dt.timezone.utc)
    return at.astimezone(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")


@contextmanager
def checked_documents(docs: DataFrame, contract: FeedContract) -> Iterator[DataFrame]:
    """The documents with their parsed ``doc``, ``violations`` and ``accepted``, for as long as a job needs them.

    Every body is parsed and checked once. The outcome lies in a working folder, which is removed at the
    end, so the lake keeps each body only where it lands. It is read in small pieces, so that the tasks
    that land and clean documents hold a few each, also where one task had to check them all.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "checked")
    try:
        with_verdict(docs, contract).write.options(**SMALL_ROW_GROUPS).parquet(path)
        yield spark.read.parquet(path)
    finally:
        remove_own_folder(spark, path)


def land_checked(lake: Lake, checked: DataFrame, load_id: str) -> None:
    """Append accepted documents to bronze, and the others with their reasons to quarantine."""
    lake.create_tables(("bronze", "quarantine"))
    lake.append("bronze", checked.filter("accepted").select(*DOCUMENT_COLUMNS), load_id)
    lake.append("quarantine", quarantine_rows(checked), load_id)


def land_bronze(lake: Lake, docs: DataFrame, contract: FeedContract, on_error: str = "quarantine", load_id: str | None = None) -> None:
    """Validate ``docs`` and land them.

    ``on_error="fail"`` raises :class:`ContractError` before anything lands
    when any document is rejected; ``"quarantine"`` sets rejected documents
    aside with their reasons so that one bad feed cannot block the rest.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    with checked_documents(docs, contract) as checked:
        rejected = checked.filter(~F.col("accepted")).select("snapshot_name", "violations")
        if on_error == "fail" and (first := rejected.first()):
            raise ContractError(f"{first['snapshot_name']} breaks the feed contract: {first['violations'][:5]}")
        land_checked(lake, checked, load_id or run_stamp())


def profile_feed(docs: DataFrame, contract: FeedContract, levels: int = 8) -> DataFrame:
    """What all documents that parse send, path by path, and where the contract does not fit it.

    Documents nested deeper than ``levels`` are walked again with twice as many.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "feed_profile")
    checked = with_verdict(docs, contract).where("doc IS NOT NULL")
    checked.select("doc", "violations").write.parquet(f"{path}/checked")
    checked = spark.read.parquet(f"{path}/checked")
    while True:
        profile.path_profile(checked, levels).write.parquet(f"{path}/levels-{levels}")
        found = spark.read.parquet(f"{path}/levels-{levels}")
        if found.where("unread").isEmpty():
            break
        levels *= 2
    return profile.contract_profile(found, checked.select(F.inline("violations")), contract.document())


def _fetched_once(lake: Lake, answers: DataFrame, stamp: str) -> DataFrame:
    """What a run fetched, written before anything is checked; a retry reads it and does not poll again."""
    path = f"{lake.root}/_fetched/run_id={stamp}"
    if not path_exists(lake.spark, f"{path}/_SUCCESS"):
        answers.write.mode("overwrite").parquet(path)
    return lake.spark.read.parquet(path)


def fetch_and_land(
    lake: Lake, endpoints: DataFrame, contract: FeedContract, on_error: str = "quarantine", stamp: str | None = None
) -> DataFrame:
    """Poll every enabled endpoint once, then validate and land what answered.

    The body that is checked is exactly the body stored. Returns what was
    fetched, as written before the check.
    """
    stamp = stamp or run_stamp()
    docs = _fetched_once(lake, feed.as_landed_documents(feed.fetch_documents(endpoints)), stamp)
    land_bronze(lake, docs, contract, on_error, stamp)
    return docs


def fetch_sites(
    lake: Lake, sites: DataFrame, contract: FeedContract, stamp: str | None = None, landed_before: DataFrame | None = None
) -> DataFrame:
    """Poll every enabled site once, land what the contract accepts, and report on each site.

    ``sites`` has ``site_id``, ``source``, ``enabled`` and ``url``. The report
    gives each polled site's ``outcome`` (``landed``, ``unchanged``, ``rejected`` or
    ``failed``), ``body``, ``body_hash``, ``fetched_at`` and, where it was rejected or failed,
    ``reason``. An answer is ``unchanged`` and does not land again if ``landed_before``
    (``site_id``, ``body_hash``) has its SHA-256 for the site.
    """
    stamp = stamp or run_stamp()
    answers = feed.fetch_addresses(sites.filter("enabled").select("site_id", "source", "url"))
    fetched = _fetched_once(lake, answers.withColumn("snapshot_name", feed.snapshot_name(F.col("fetched_at"))), stamp)
    if landed_before is None:
        landed_before = fetched.select("site_id", F.lit(None).cast("string").alias("body_hash")).limit(0)
    verdicts = f"{lake.root}/_verdicts/run_id={stamp}"
    with checked_documents(fetched.filter("error IS NULL").withColumn("body_hash", F.sha2("body", 256)), contract) as checked:
        seen = landed_before.select("site_id", "body_hash", F.lit(True).alias("seen"))
        outcome = F.when(~F.col("accepted"), "rejected").when(F.col("seen"), "unchanged").otherwise("landed")
        rules = F.array_join(F.array_distinct(F.transform("violations", lambda v: v["rule"])), ", ")
        judged = checked.select("site_id", "body_hash", "accepted", rules.alias("rules")).join(seen, ["site_id", "body_hash"], "left")
        judged.select("site_id", "body_hash", outcome.alias("outcome"), "rules").write.mode("overwrite").parquet(verdicts)
        judged = lake.spark.read.parquet(verdicts)
        land_checked(lake, checked.join(judged.where("outcome = 'unchanged'"), "site_id", "left_anti"), stamp)
    return fetched.join(judged, "site_id", "left").select(
        "site_id",
        "source",
        F.coalesce("outcome", F.lit("failed")).alias("outcome"),
        F.when(F.col("error").isNull(), F.col("body")).alias("body"),
        "body_hash",
        F.when(F.col("error").isNull(), F.col("fetched_at")).alias("fetched_at"),
        F.coalesce("error", F.when(F.col("outcome") == "rejected", F.col("rules"))).alias("reason"),
    )


def poll_round(lake: Lake, sites: DataFrame, contract: FeedContract, number: int) -> None:
    """Poll every enabled site and land what has changed since it last landed from the same site.

    The outcome for each site is kept below ``polls``, one partition for each round. A
    repeated round uses the answers it has fetched already and replaces what it wrote.
    """
    earlier = read_polls(lake).where((F.col("round") < number) & (F.col("outcome") == "landed"))
    landed = earlier.groupBy("site_id").agg(F.max_by("body_hash", "round").alias("body_hash"))
    report = fetch_sites(lake, sites, contract, f"round-{number}", landed)
    report.drop("body").write.mode("overwrite").parquet(f"{lake.root}/polls/round={number}")


def read_polls(lake: Lake) -> DataFrame:
    """The outcome of every site in every round."""
    spark, schema = lake.spark, "site_id long, source string, outcome string, body_hash string, fetched_at timestamp, reason string, round int"
    if not path_exists(spark, f"{lake.root}/polls"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{lake.root}/polls")


def read_landings(lake: Lake) -> DataFrame:
    """Every document that landed from a site: ``site_id``, ``source``, ``round`` and the ``body`` as it was served."""
    landed = read_polls(lake).where("outcome = 'landed'").select("site_id", "source", "round")
    answers = lake.spark.read.parquet(f"{lake.root}/_fetched").select("site_id", F.regexp_extract("run_id", r"^round-(\d+)$", 1).try_cast("int").alias("round"), "body")
    return landed.join(answers, ["site_id", "round"]).select("site_id", "source", "round", "body")


def write_silver(lake: Lake, rows: DataFrame, stamp: str) -> DataFrame:
    """Write a cleaned batch as the latest batch and as history ``run_id=stamp``.

    Both copies come from one materialised batch; the history copy uses a
    dynamic partition overwrite, so a retried run replaces its own output.
    Returns the history batch as read back.
    """
    history = f"{lake.path('silver/history')}"
    (
        rows.select(*STAGING_COLUMNS)
        .withColumn("run_id", F.lit(stamp))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(history)
    )
    # A batch without rows leaves no folder of its own, so the whole history is read with its schema.
    runs = lake.spark.read.schema(T.StructType([*STAGING_SCHEMA.fields, T.StructField("run_id", T.StringType())])).parquet(history)
    batch = runs.filter(F.col("run_id") == stamp).select(*STAGING_COLUMNS)
    batch.write.mode("overwrite").parquet(lake.path("silver/latest"))
    return batch


def record_metrics(lake: Lake, job: str, stamp: str, metrics: dict) -> None:
    """Keep one row of run metrics (for example dropped entries) per run."""
    row = {"job": job, "run_id": stamp, **{k: int(v) for k, v in metrics.items()}}
    lake.spark.createDataFrame([row]).write.mode("overwrite").parquet(
        f"{lake.root}/_metrics/{job}/run_id={stamp}"
    )


def transform_silver(lake: Lake, accepted: DataFrame, stamp: str | None = None) -> DataFrame:
    """Clean accepted documents (with ``doc``) into a silver batch.

    Records the number of station entries dropped for a missing or invalid
    time. Returns the batch as written.
    """
    stamp = stamp or run_stamp()
    counts = Observation("silver_entries")
    batch = write_silver(lake, clean_stations(accepted, counts=counts), stamp)
    record_metrics(lake, "silver", stamp, counts.get)
    return batch


def latest_accepted(checked: DataFrame) -> DataFrame:
    """Accepted rows carrying the greatest snapshot name, exact repeats once.

    Raises :class:`NoSnapshotError` when no document is accepted.
    """
    accepted = checked.filter("accepted")
    newest = accepted.agg(F.max("snapshot_name")).first()[0]
    if newest is None:
        raise NoSnapshotError("no accepted feed snapshot to transform")
    return accepted.filter(F.col("snapshot_name") == newest).dropDuplicates(
        ["source", "snapshot_name", "fetched_at", "body"]
    )


def transform_latest_silver(lake: Lake, checked: DataFrame, stamp: str | None = None) -> DataFrame:
    """Clean only the newest accepted snapshot, as the weekly transform does."""
    return transform_silver(lake, latest_accepted(checked), stamp)


def silver_batch_rows(silver_files: DataFrame, latest_name: str = SILVER_LATEST_NAME) -> DataFrame:
    """Rows of waiting silver files in the staging schema, each batch once.

    The latest copy repeats the newest history file and is skipped. Epoch
    microsecond times become timestamps and whole-number counts become
    BIGINT; a fractional count fails the job.
    """
    rows = silver_files.filter(F.col("file_name") != latest_name)
    typed = {
        "timestamp": F.timestamp_micros(F.col("timestamp").cast("bigint")),
        "free_bikes": C.whole_count(F.col("free_bikes").cast("double"), "free_bikes"),
        "empty_slots": C.whole_count(F.col("empty_slots").cast("double"), "empty_slots"),
        "ebikes": C.whole_count(F.col("ebikes").cast("double"), "ebikes"),
    }
    return rows.select(*[typed.get(c, F.col(c)).alias(c) for c in STAGING_COLUMNS])


def load_staging(lake: Lake, rows: DataFrame, load_id: str) -> None:
    """Add a batch to staging under its load; a repeated load replaces itself, a missing table fails."""
    lake.append("staging", rows.select(*STAGING_COLUMNS), load_id)


def affected_dates(batch: DataFrame) -> list:
    """Distinct observation dates of a batch (a short list, collected), from the partitions where it is a table."""
    date = F.col("event_date") if "event_date" in batch.columns else event_date(F.col("timestamp"))
    return sorted(r[0] for r in batch.select(date).distinct().collect() if r[0] is not None)


def merge_master(lake: Lake, dates: list | None = None, since: dt.date | None = None) -> None:
    """Upsert staging into master, date partitions at a time.

    ``dates`` limits the merge to those observation dates (the dates a
    batch touched); because the date is a function of the key, merging only
    those dates is exact. All staged rows of a date take part, not only the
    latest batch, so an old snapshot arriving late never wins. ``None``
    merges every date in staging. ``since`` leaves out older snapshots, which is
    exact once they are merged and the batch has none of them: they can't win again.

    Rows of both tables are dealt once, into the ranges in which master keeps them.
    """
    staging = lake.read("staging")
    master = lake.read("master")
    if dates is None:
        dates = affected_dates(staging)
    if not dates:
        return
    staging = staging.filter(F.col("event_date").isin(dates)).drop("load_id")
    if since is not None:
        staging = staging.filter(F.col("snapshot_time") >= F.lit(since))
    master = master.filter(F.col("event_date").isin(dates))
    key = ("event_date", *OBSERVATION_KEY)
    merged = settle(candidates(master, staging).repartitionByRange(*key), key)
    lake.overwrite_partitions("master", merged, in_ranges=True)


def merge_weekly(lake: Lake, observations: DataFrame) -> None:
    """Stage and merge observations week by week, in the order in which they were transformed.

    They are parted by week once, so that each step reads its own week only, and sorted, as
    neighbours that are alike take less than half the space whenever they are shuffled.
    """
    path = new_run_dir(lake.spark, "weeks")
    try:
        parted = observations.withColumn("week", week_start(F.col("snapshot_time")))
        parted.sortWithinPartitions("week", event_date(F.col("timestamp")), *OBSERVATION_KEY).write.partitionBy("week").parquet(path)
        by_week = lake.spark.read.schema(T.StructType([*observations.schema, T.StructField("week", T.DateType())])).parquet(path)
        weeks = [start for (start,) in by_week.select("week").distinct().collect()]
        for start in sorted(weeks, key=lambda w: (w is not None, w)):
            batch = by_week.filter(F.col("week").eqNullSafe(F.lit(start))).drop("week")
            load_staging(lake, batch, f"week-{start}")
            merge_master(lake, affected_dates(batch), start)
    finally:
        remove_own_folder(lake.spark, path)


def publish_gold(lake: Lake, as_of=None, days: int = 7, threshold: float = 0.8) -> DataFrame:
    """Replace gold with the utilization of the weeks since ``days`` before ``as_of`` (default: today)."""
    master = lake.read("master")
    gold = station_utilization_weekly(master, as_of, days, threshold, date_column="event_date")
    lake.replace("gold", gold)
    return lake.read("gold")


def lake_run(
    lake: Lake,
    docs: DataFrame,
    contract: FeedContract,
    as_of=None,
    days: int = 7,
    threshold: float = 0.8,
    merge_all: bool = False,
    stamp: str | None = None,
) -> DataFrame:
    """One run of all layers over a batch of newly landed documents.

    Validates and lands the documents (rejects quarantined, the run goes
    on), cleans every accepted one, stages the batch, merges master and
    replaces gold. ``merge_all`` merges every staged date (for a lake whose
    staging holds rows never merged); otherwise only the batch's dates. A
    run repeated under its ``stamp`` replaces what it wrote before.
    """
    stamp = stamp or run_stamp()
    lake.create_tables()
    with checked_documents(docs, contract) as checked:
        land_checked(lake, checked, stamp)
        batch = transform_silver(lake, checked.filter("accepted"), stamp)
    load_staging(lake, batch, stamp)
    merge_master(lake, None if merge_all else affected_dates(batch))
    return publish_gold(lake, as_of, days, threshold)


def weekly_run(
    lake: Lake,
    docs: DataFrame,
    contract: FeedContract,
    as_of=None,
    days: int = 7,
    threshold: float = 0.8,
    merge_all: bool = False,
    stamp: str | None = None,
) -> DataFrame:
    """The scheduled weekly run: only the newest accepted snapshot is cleaned.

    Validation comes first; when no document is accepted the run fails
    before writing anything.
    """
    stamp = stamp or run_stamp()
    with checked_documents(docs, contract) as checked:
        latest = latest_accepted(checked)
        lake.create_tables()
        land_checked(lake, checked, stamp)
        batch = transform_silver(lake, latest, stamp)
    load_staging(lake, batch, stamp)
    merge_master(lake, None if merge_all else affected_dates(batch))
    return publish_gold(lake, as_of, days, threshold)


def backfill(lake: Lake, archive: str, contract: FeedContract, source: str = "archive", threshold: float = 0.8) -> DataFrame:
    """Build the lake from a folder of archived snapshot files, every file and not only the newest; returns master.

    Accepted files are landed, cleaned and staged as one load and merged at once, and gold gets every
    week in master. Files whose names give no landing time are set aside; ``set_aside`` below the
    lake lists them. Run again on the same archive, the job replaces what it wrote with the same rows.
    """
    lake.create_tables()
    files = feed.read_archive(lake.spark, archive)
    files.where("fetched_at IS NULL").select("path").write.mode("overwrite").parquet(lake.path("set_aside"))
    docs = files.where("fetched_at IS NOT NULL").select(F.lit(source).alias("source"), "snapshot_name", "fetched_at", "body")
    with checked_documents(docs, contract) as checked:
        land_checked(lake, checked, source)
        load_staging(lake, clean_stations(checked.filter("accepted")), source)
    merge_master(lake, None)
    master = lake.read("master").select(*MASTER_COLUMNS)
    lake.replace("gold", weekly_utilization(master, threshold))
    return master


def bootstrap_lake(lake: Lake, staging: DataFrame | None = None, master: DataFrame | None = None) -> Lake:
    """Create the lake's tables, optionally initialised from existing rows."""
    if staging is not None and not path_exists(lake.spark, lake.path("staging")):
        lake.load("staging", staging.select(*STAGING_COLUMNS))
    if master is not None and not path_exists(lake.spark, lake.path("master")):
        lake.load("master", master)
    lake.create_tables()
    return lake
