"""Tasks get small pieces, as an observation takes far more memory than space in a file."""

from pyspark.sql import functions as F

from velolake.session import FIRST_PARTITIONS, configure
from velolake.sources.tables import read_table, short_ranges

ROWS = 5_000_000  # 40 MB of numbers that do not compress


def test_no_task_reads_or_fetches_a_whole_table(spark, tmp_path):
    rows = spark.range(0, ROWS, 1, 1).select(F.xxhash64("id").alias("x"))
    rows.write.option("parquet.block.size", 1 << 22).parquet(f"{tmp_path}/numbers.parquet")
    # As on a table so large that every task gets as much as it may.
    large = {"spark.sql.files.minPartitionNum": "1", "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    try:
        for key, value in large.items():
            spark.conf.set(key, value)
        numbers = read_table(configure(spark), str(tmp_path), "numbers")
        read = numbers.select(F.spark_partition_id().alias("task")).distinct().count()
        fetched = numbers.repartition("x").select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        for key in large:
            spark.conf.unset(key)
    assert read >= 8 and fetched >= 5


def test_few_shuffle_partitions_do_not_make_large_tasks(spark):
    changed = {"spark.sql.shuffle.partitions": "2", FIRST_PARTITIONS: "2", "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        numbers = configure(spark).range(0, ROWS, 1, 4).select(F.xxhash64("id").alias("x"))
        fetched = numbers.repartition("x").select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert fetched >= 3


def test_tasks_fetch_less_of_rows_in_ranges(spark):
    whole = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    before = spark.conf.get(whole)
    numbers = configure(spark).range(0, ROWS, 1, 4).select(F.xxhash64("id").alias("x"))
    try:
        spark.conf.set(whole, "false")
        by_hash = numbers.repartition("x").select(F.spark_partition_id().alias("task")).distinct().count()
        with short_ranges(spark):
            in_ranges = numbers.repartitionByRange("x").select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.set(whole, before)
    assert in_ranges > 1.5 * by_hash


def test_larger_tables_are_dealt_into_more_partitions(spark):
    before = spark.conf.get(FIRST_PARTITIONS)
    try:
        found = [int(configure(spark, size).conf.get(FIRST_PARTITIONS)) for size in (1 << 20, 1 << 30, 6 << 30)]
    finally:
        spark.conf.set(FIRST_PARTITIONS, before)
    assert found == [int(before), 512, 3072]
