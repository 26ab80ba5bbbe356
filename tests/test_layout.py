"""Files along a space-filling curve: nothing lost, even sizes, and most files skipped."""

import glob
import math
import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tests.frames import assert_same_rows, spark_rows
from velolake.operators.layout import files_read, write_along_curve


def cell(row):
    """The cell along each side of the map, or None where a coordinate is missing."""
    return tuple(None if x is None or math.isnan(x) else math.floor(20 * x) for x in (row["latitude"], row["longitude"]))


def reaches(cells, window):
    """Whether the ranges of a file's coordinates, each taken by itself, meet a cell."""
    known = [[c[side] for c in cells if c[side] is not None] for side in (0, 1)]
    return all(found and min(found) <= at <= max(found) for found, at in zip(known, window))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_files_hold_all_rows_and_most_are_skipped(spark, tmp_path, tables):
    master = spark.read.parquet(os.path.join(data_dir(), tables, "station_master.parquet"))
    path = str(tmp_path / "master")
    write_along_curve(master, path)
    written = spark.read.parquet(path)
    assert master.exceptAll(written).isEmpty() and written.exceptAll(master).isEmpty()

    parts = [pq.ParquetFile(f).read().to_pylist() for f in glob.glob(f"{path}/*.parquet")]
    parts = [p for p in parts if p]
    assert len(parts) >= 64 and max(map(len, parts)) <= 2 * master.count() / len(parts)
    want = {}
    for window in {("day", str(r["timestamp"].date())) for p in parts for r in p}:
        days = [[str(r["timestamp"].date()) for r in p] for p in parts]
        want[window] = (sum(d.count(window[1]) for d in days), sum(min(d) <= window[1] <= max(d) for d in days))
    cells = [[cell(r) for r in p] for p in parts]
    for i, j in {c for found in cells for c in found if None not in c}:
        want["area", f"{i},{j}"] = (sum(found.count((i, j)) for found in cells), sum(reaches(found, (i, j)) for found in cells))
    found = files_read(written)
    assert_same_rows(spark_rows(found), [(*window, rows, len(parts), read) for window, (rows, read) in want.items()], "windows")
    for kind in ("day", "area"):
        of_kind = [x for (k, _), x in want.items() if k == kind]
        assert sum(rows * read for rows, read in of_kind) / sum(rows for rows, _ in of_kind) / len(parts) <= 0.5


def test_tables_with_few_rows(spark, tmp_path):
    master = spark.read.parquet(os.path.join(data_dir(), "odd", "station_master.parquet"))
    for rows in (0, 3):
        write_along_curve(master.limit(rows), str(tmp_path / f"{rows}"))
        assert spark.read.parquet(str(tmp_path / f"{rows}")).count() == rows
