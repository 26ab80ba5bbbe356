"""Every query with a plain-SQL statement matches DuckDB over the same tables."""

import os

import duckdb
import pytest

import velolake.plans.queries as Q
from velolake.plans.plain_sql import QUERY_SQL
from tests.conftest import data_dir
from tests.frames import assert_same_rows, rows_of, spark_rows

TABLES = ("feed_docs", "feed_endpoints", "silver_batches", "station_staging", "station_master")
SETS = ("sf0.01", "odd")


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
@pytest.mark.parametrize("table_set", SETS)
def test_query_matches_sql(spark, name, table_set):
    folder = os.path.join(data_dir(), table_set)
    actual_df = getattr(Q, name)(spark, folder)
    columns = actual_df.columns
    expected = duck(folder).execute(QUERY_SQL[name]).fetchdf()
    assert list(expected.columns) == columns
    assert_same_rows(spark_rows(actual_df), rows_of(expected, columns), name)
