"""Feed documents: distributed polling and raw snapshot files.

Polling runs on the executors: the endpoint list becomes distinct addresses
(see :func:`velolake.operators.feeds.poll_targets`), spread over tasks, each
task fetching its share a few at a time. ``file://`` addresses work
offline. Raw snapshot files land as one JSON document per object and are
read back as whole texts, never split.
"""

from __future__ import annotations

import datetime as dt
import re
import urllib.request
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolake.functions.timecols import SNAPSHOT_STAMP_FORMAT
from velolake.operators.feeds import poll_targets

# Addresses whose answers a task holds at a time.
FETCHED_TOGETHER = 8

# Object name of a raw snapshot: a prefix, the landing stamp, a suffix.
SNAPSHOT_PREFIX = "raw/station_status_"
SNAPSHOT_SUFFIX = ".json"


def _answer(url: str | None, timeout: float) -> tuple:
    """Landing time, status, body and error of one request; a failure is recorded, never raised."""
    status, body, error = None, None, None
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            body = resp.read().decode("utf-8")
    except Exception as exc:
        error = f"{type(exc).__name__}: {exc}"
    return dt.datetime.now(dt.timezone.utc), status, body, error


def fetch_addresses(targets: DataFrame, partitions: int | None = None, timeout: float = 30.0) -> DataFrame:
    """Fetch the ``url`` of every row on the executors; adds ``fetched_at``, ``status``, ``body`` and ``error``.

    The rows are spread over ``partitions`` tasks (default: the session's
    number of shuffle partitions). The result should be materialised before
    validation so that the body checked is the body stored.
    """
    added = T.StructType.fromDDL("fetched_at timestamp, status int, body string, error string")
    kinds = [pa.timestamp("us", "UTC"), pa.int32(), pa.string(), pa.string()]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for begin in range(0, rows.num_rows, FETCHED_TOGETHER):
                some = rows.slice(begin, FETCHED_TOGETHER)
                answers = zip(*(_answer(url, timeout) for url in some["url"].to_pylist()), strict=True)
                columns = [pa.array(values, kind) for values, kind in zip(answers, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*some.columns, *columns], [*some.schema.names, *added.fieldNames()])

    partitions = partitions or int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return targets.repartition(partitions).mapInArrow(fetch, T.StructType([*targets.schema, *added]))


def fetch_documents(endpoints: DataFrame, partitions: int | None = None, timeout: float = 30.0) -> DataFrame:
    """Fetch every enabled endpoint's feed once; one row per distinct address."""
    return fetch_addresses(poll_targets(endpoints).select("url", "sources"), partitions, timeout)


def as_landed_documents(fetched: DataFrame) -> DataFrame:
    """Successful fetches as landed document rows, one per source served."""
    ok = fetched.filter(F.col("body").isNotNull() & F.col("error").isNull())
    return ok.select(
        F.explode("sources").alias("source"),
        snapshot_name(F.col("fetched_at")).alias("snapshot_name"),
        "fetched_at",
        "body",
    )


def snapshot_name(fetched_at):
    """Object name of a raw snapshot landed at ``fetched_at``."""
    return F.concat(
        F.lit(SNAPSHOT_PREFIX), F.date_format(fetched_at, SNAPSHOT_STAMP_FORMAT), F.lit(SNAPSHOT_SUFFIX)
    )


def read_snapshot_files(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Raw snapshot files below ``path`` as landed document rows.

    Each file is one document read whole; its landing time comes from the
    stamp in its name, and files whose names have none are passed over.
    Raises when the folder holds no snapshot.
    """
    texts = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"), F.col("_metadata.file_name").alias("file_name")
    )
    stamp = F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})", 1)
    docs = texts.select(
        F.lit(source).alias("source"),
        F.concat(F.lit("raw/"), F.col("file_name")).alias("snapshot_name"),
        F.try_to_timestamp(stamp, F.lit(SNAPSHOT_STAMP_FORMAT)).alias("fetched_at"),
        "body",
    ).filter("fetched_at IS NOT NULL")
    if docs.select("snapshot_name").isEmpty():
        raise FileNotFoundError(f"no snapshot found below {path}")
    return docs


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every file at any depth below ``path`` as a whole text, with the landing time that its name gives.

    Snapshots are named ``station_status_YYYY-MM-DD_HH-mm-ss.json``, in UTC; other files have no
    ``fetched_at``. Raises when there is no file at all.
    """
    texts = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    name = F.col("_metadata.file_name")
    stamp = F.regexp_extract(name, r"^station_status_(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})\.json$", 1)
    files = texts.select(
        F.col("_metadata.file_path").alias("path"),
        F.concat(F.lit("raw/"), name).alias("snapshot_name"),
        F.try_to_timestamp(stamp, F.lit(SNAPSHOT_STAMP_FORMAT)).alias("fetched_at"),
        F.col("value").alias("body"),
    )
    if files.select("path").isEmpty():
        raise FileNotFoundError(f"no file found below {path}")
    return files


def read_silver_files(spark: SparkSession, path: str, glob: str = "*.parquet") -> DataFrame:
    """Every silver Parquet file below ``path`` whose name matches ``glob``.

    The search is recursive, and the glob applies to file names only, so
    ``*.parquet`` finds history files in sub-folders too. Each row carries
    its ``file_name`` relative to ``path``; see
    :func:`velolake.plans.jobs.silver_batch_rows` for loading them, which
    skips the latest copy. A count column may be whole in one file and
    DOUBLE in the next: files of one schema are read together, and numbers
    that differ in type become DOUBLE. Executors read the files' footers.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(path)
    names = [name for (name,) in listed.select("path").collect()]
    if not names:
        raise FileNotFoundError(f"no silver file below {path}")
    return silver_files(spark, path, names)


def silver_files(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """The silver files ``names``, all below ``path``; see :func:`read_silver_files`."""
    root = path.rstrip("/") + "/"
    alike = file_columns(spark, names).groupBy("columns").agg(F.sort_array(F.collect_list("path")).alias("paths"))
    tables = [spark.read.parquet(*paths) for (paths,) in alike.orderBy("columns").select("paths").collect()]
    kinds: dict[str, set[str]] = {}
    for table in tables:
        for column, kind in table.dtypes:
            kinds.setdefault(column, set()).add(kind)
    mixed = {column for column, found in kinds.items() if len(found) > 1 and found <= {"int", "bigint", "float", "double"}}
    relative = F.regexp_replace(F.col("_metadata.file_path"), r"^.*?" + re.escape(root.split("://")[-1]), "")
    rows = [t.select(relative.alias("file_name"), *(F.col(c).cast("double").alias(c) if c in mixed else F.col(c) for c in t.columns)) for t in tables]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)


def file_columns(spark: SparkSession, names: list[str]) -> DataFrame:
    """The ``columns`` of each Parquet file with their types, as text, beside its ``path``.

    A file ends with its footer, the footer's length and a mark of four bytes; only these leave the scan.
    """
    content = F.col("content")
    length = F.conv(F.concat(*(F.hex(F.substring(content, at, 1)) for at in (-5, -6, -7, -8))), 16, 10).cast("int")
    footers = spark.read.format("binaryFile").load(names).select("path", F.substring(content, -length - 8, length + 8).alias("footer"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = (pq.read_schema(pa.BufferReader(b"PAR1" + footer)) for footer in batch["footer"].to_pylist())
            columns = [", ".join(f"{c.name} {c.type}" for c in schema) for schema in schemas]
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(columns, pa.string())], ["path", "columns"])

    return footers.mapInArrow(described, "path string, columns string")
