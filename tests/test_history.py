"""Master at any past moment equals a merge of what was staged by then."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.frames import assert_same_rows, spark_rows
from velolake.operators.history import master_at, master_history
from velolake.operators.merge import upsert
from velolake.schemas import MASTER_COLUMNS, STAGING_COLUMNS


@pytest.mark.parametrize("loads", [1, 3, 8])
def test_past_master_is_what_merges_made_of_it(spark, loads):
    staging = spark.read.parquet(os.path.join(data_dir(), "odd", "station_staging.parquet")).select(*STAGING_COLUMNS)
    staging = staging.where("station_id < '4'")
    times = [t for (t,) in staging.select("snapshot_time").distinct().orderBy("snapshot_time").limit(loads).collect()]
    master = staging.limit(0).select(*MASTER_COLUMNS)
    for time in times:
        master = upsert(master, staging.where(F.col("snapshot_time") == time))
    history = master_history(staging.unionByName(staging.limit(50)))
    assert_same_rows(spark_rows(master_at(history, times[-1])), spark_rows(master.select(*MASTER_COLUMNS)), "master")
