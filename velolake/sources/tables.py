"""Lake tables as partitioned Parquet folders.

Layout below one lake root::

    bronze/fetch_date=.../load_id=.../      accepted feed documents, body as text
    quarantine/fetch_date=.../load_id=.../  rejected documents with their reasons
    silver/latest/                the newest cleaned batch (overwritten)
    silver/history/run_id=.../    every cleaned batch under its UTC run stamp
    staging/event_date=.../load_id=.../     every loaded observation, repeats included
    master/event_date=.../        one row per observation key
    gold/                         weekly utilization, replaced each run

Tables that loads append to keep each load, a batch run or a batch of a
stream, in partitions of its own. A repeated load replaces its own rows, and
streams and batch jobs share a table.

Staging and master are partitioned by the observation's UTC date and sorted
by station within each date, so merges and rollups read only the dates they
need. Plain Parquet has no ``MERGE``; an upsert rewrites the affected date
partitions with a dynamic partition overwrite, after first writing the new
rows to a side folder so that a failed publish can be repeated and no
partition is ever read and overwritten by the same job.

A partition overwrite is not atomic across partitions, so a table takes one
writer at a time (one scheduled run, or one stream per table); readers see
each partition either before or after a publish.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolake.schemas import (
    BRONZE_SCHEMA,
    GOLD_SCHEMA,
    MASTER_SCHEMA,
    QUARANTINE_SCHEMA,
    STAGING_SCHEMA,
)
from velolake.session import FIRST_PARTITIONS, SESSION_SETTINGS

# Ranges that the rows of a finished table are dealt into at least.
LEAST_RANGES = 1000
# How much of them a task fetches. Neighbours take half the space of rows dealt by hash, so this is half as much.
FETCHED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
RANGE_BYTES = "4m"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_bytes(spark: SparkSession, folder: str, name: str) -> int:
    """How much the files of the table ``name`` take."""
    p, fs = _hadoop_path(spark, f"{folder.rstrip('/')}/{name}.parquet")
    return fs.getContentSummary(p).getLength()


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def one_file_in_a_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Tasks that read files take one each, so that ranges in files are not mixed."""
    return _setting(spark, "spark.sql.files.openCostInBytes", spark.conf.get("spark.sql.files.maxPartitionBytes"))


@contextmanager
def short_ranges(spark: SparkSession) -> Iterator[None]:
    """Rows dealt by range go into many short ranges, so that no task gets more than it can sort in memory.

    Adaptive execution puts neighbouring ranges together up to ``RANGE_BYTES``, or what else a session asks for.
    Neighbours are alike, so many ranges take no more space than few.
    """
    ranges = str(max(LEAST_RANGES, int(spark.conf.get(FIRST_PARTITIONS, None) or 0)))
    fetched = spark.conf.get(FETCHED)
    with _setting(spark, FIRST_PARTITIONS, ranges), _setting(spark, FETCHED, RANGE_BYTES if fetched == SESSION_SETTINGS[FETCHED] else fetched):
        yield


class TableSpec:
    def __init__(self, name: str, schema: T.StructType, partition: str | None, cluster=(), by_load: bool = False):
        self.name = name
        self.schema = schema
        self.partition = partition
        self.cluster = tuple(cluster)
        self.by_load = by_load

    @property
    def partitions(self) -> list[str]:
        return [*([self.partition] if self.partition else []), *(["load_id"] if self.by_load else [])]

    @property
    def full_schema(self) -> T.StructType:
        if self.partition is None or self.partition in self.schema.fieldNames():
            return self.schema
        load = [T.StructField("load_id", T.StringType())] if self.by_load else []
        return T.StructType([*self.schema.fields, T.StructField(self.partition, T.DateType()), *load])


TABLES = {
    "bronze": TableSpec(
        "bronze",
        T.StructType([f for f in BRONZE_SCHEMA.fields if f.name != "fetch_date"]),
        "fetch_date",
        by_load=True,
    ),
    "quarantine": TableSpec("quarantine", QUARANTINE_SCHEMA, "fetch_date", by_load=True),
    "staging": TableSpec("staging", STAGING_SCHEMA, "event_date", ("station_id", "timestamp"), by_load=True),
    "master": TableSpec("master", MASTER_SCHEMA, "event_date", ("station_id", "timestamp")),
    "gold": TableSpec("gold", GOLD_SCHEMA, None),
}

# The load of rows that a table starts with.
INITIAL_LOAD = "initial"

# How each partitioned table derives its partition column.
PARTITION_SOURCES = {"fetch_date": "fetched_at", "event_date": "timestamp"}


class Lake:
    """The lake's tables below one root folder (shared by all executors)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- table lifecycle -------------------------------------------------
    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def create_tables(self, names=tuple(TABLES)) -> None:
        """Create every missing table as an empty folder with its schema."""
        for name in names:
            if not self.exists(name):
                spec = TABLES[name]
                empty = self.spark.createDataFrame([], spec.full_schema)
                writer = empty.write.mode("errorifexists")
                writer.partitionBy(*spec.partitions).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """The table with its partition column; fails when it is missing."""
        if not self.exists(name):
            raise FileNotFoundError(f"table {name} does not exist at {self.path(name)}")
        return self.spark.read.schema(TABLES[name].full_schema).parquet(self.path(name))

    # -- writes ------------------------------------------------------------
    def _with_partitions(self, name: str, df: DataFrame, load_id: str) -> DataFrame:
        """The table's columns and those it is partitioned by."""
        spec = TABLES[name]
        out = df.select(*spec.schema.fieldNames())
        if spec.partition is not None:
            out = out.withColumn(spec.partition, F.to_date(F.col(PARTITION_SOURCES[spec.partition])))
        return out.withColumn("load_id", F.lit(load_id)) if spec.by_load else out

    def _laid_out(self, name: str, df: DataFrame, load_id: str) -> DataFrame:
        """Cluster the rows of a load by partition and key.

        Documents are written straight from the scan, as their bodies are too
        large to shuffle. For observations, a rebalance on the partition
        column sends each date to few tasks (so a date gets few files) while
        adaptive execution splits a date that is too large across several
        tasks and merges small ones; no sampling pass re-runs the upstream
        plan. Within each task rows are sorted by date, station and time.
        """
        spec = TABLES[name]
        out = self._with_partitions(name, df, load_id)
        if spec.cluster:
            out = out.hint("rebalance", spec.partition).sortWithinPartitions(*spec.partitions, *spec.cluster)
        return out

    def conform(self, name: str, df: DataFrame) -> DataFrame:
        """Match the table's columns by position and cast to their types."""
        spec = TABLES[name]
        if len(df.columns) != len(spec.schema.fields):
            raise ValueError(
                f"{name} takes {len(spec.schema.fields)} columns by position, got {len(df.columns)}"
            )
        return df.select(
            *[F.col(src).cast(f.dataType).alias(f.name) for src, f in zip(df.columns, spec.schema.fields)]
        )

    def append(self, name: str, df: DataFrame, load_id: str) -> None:
        """Add the rows of a load to an existing table, by position; a missing table fails the job.

        The same load appended again replaces its earlier rows.
        """
        if not self.exists(name):
            raise FileNotFoundError(f"table {name} does not exist at {self.path(name)}")
        writer = self._laid_out(name, self.conform(name, df), load_id).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(*TABLES[name].partitions).parquet(self.path(name))

    def overwrite_partitions(self, name: str, df: DataFrame, in_ranges: bool = False) -> None:
        """Replace exactly the partitions present in ``df``; others survive.

        The rows go to a side folder first: the publish then reads only the
        side folder, so the job never overwrites a partition it is reading,
        and a failed publish can be repeated from the side folder. Rows that
        lie ``in_ranges`` of partition and key already are not shuffled again.
        """
        spec = TABLES[name]
        side = f"{self.root}/_pending/{name}-{uuid.uuid4().hex[:12]}"
        with short_ranges(self.spark) if in_ranges else nullcontext():
            df.select(*spec.schema.fieldNames()).write.mode("errorifexists").parquet(side)
        pending = self.spark.read.schema(spec.schema).parquet(side)
        if in_ranges:
            staged = self._with_partitions(name, pending, INITIAL_LOAD).sortWithinPartitions(*spec.partitions, *spec.cluster)
        else:
            staged = self._in_ranges(name, pending)
        with one_file_in_a_task(self.spark) if in_ranges else short_ranges(self.spark):
            (
                staged.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*spec.partitions)
                .parquet(self.path(name))
            )
        remove_own_folder(self.spark, side)

    def _in_ranges(self, name: str, df: DataFrame) -> DataFrame:
        """Rows of a finished table in ranges of partition and key, so that files of one date hold stations of their own.

        Finding the ranges reads ``df`` once more.
        """
        spec = TABLES[name]
        out = self._with_partitions(name, df, INITIAL_LOAD)
        order = [*spec.partitions, *spec.cluster]
        return out.repartitionByRange(*order).sortWithinPartitions(*order)

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table's rows as a whole."""
        spec = TABLES[name]
        laid = self._in_ranges(name, df) if spec.cluster else self._with_partitions(name, df, INITIAL_LOAD)
        with short_ranges(self.spark) if spec.cluster else nullcontext():
            laid.write.mode("overwrite").partitionBy(*spec.partitions).parquet(self.path(name))

    def load(self, name: str, df: DataFrame) -> None:
        """Initialise a table from existing rows (for example a prior export)."""
        self.replace(name, self.conform(name, df))
