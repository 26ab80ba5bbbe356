"""Files laid out so that queries for a day and queries for a map area both skip most of them.

Sorting by day helps only one kind. Here rows follow a curve that fills space
and time: each dimension is cut into parts with equally many rows, and the bits
of the three part numbers take turns in the sort key. So each file holds a short
time and a small area.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The dimensions in the order in which their bits take turns.
DIMENSIONS = {"timestamp": F.unix_micros, "latitude": F.col, "longitude": F.col}
LEAST_FILES = 64
#: Map cells in a degree.
CELLS = 20


def curve_key(observations: DataFrame, bits: int = 4) -> Column:
    """Where a row lies on the curve; missing values lie at its beginning. Reads the three columns once for their quantiles."""
    parts = 1 << bits
    bounds = observations.agg(*(F.percentile_approx(known(of(name)), [i / parts for i in range(1, parts)], 1000) for name, of in DIMENSIONS.items())).first()
    digits = []
    for column, (name, of), cuts in zip(range(3), DIMENSIONS.items(), bounds, strict=True):
        value = known(of(name))
        part = reduce(lambda total, cut: total + F.when(value > cut, 1).otherwise(0), cuts or [], F.lit(0))
        digits += [F.shiftleft(part.bitwiseAND(1 << bit), 2 * bit + 2 - column) for bit in range(bits)]
    return reduce(Column.bitwiseOR, digits)


def known(value: Column) -> Column:
    """The value, or NULL where it is not a number."""
    return F.nanvl(value.cast("double"), F.lit(None).cast("double"))


def write_along_curve(observations: DataFrame, path: str, rows_per_file: int = 4_000_000) -> None:
    """Write the rows once, unchanged, in files of about equal size along the curve; at least 64 unless there are fewer rows."""
    rows = observations.count()
    files = max(1, min(rows, max(LEAST_FILES, math.ceil(rows / rows_per_file))))
    order = ["_key", *(c for c in ("timestamp", "station_id") if c in observations.columns)]
    observations.withColumn("_key", curve_key(observations)).repartitionByRange(files, *order).drop("_key").write.parquet(path)


def files_read(written: DataFrame) -> DataFrame:
    """For each day and map cell with rows: how many files a query for it reads, by the ranges in their footers, and how many there are.

    ``written`` is read from files. A cell ``i,j`` is a twentieth of a degree wide and high. Each file
    is matched by the days and the rows of cells that it reaches, not with every window.
    """
    i, j = (F.floor(known(F.col(name)) * CELLS) for name in ("latitude", "longitude"))
    rows = written.select(F.col("_metadata.file_path").alias("file"), F.to_date("timestamp").alias("day"), i.alias("i"), j.alias("j"))
    ranges = [f(c).alias(f"{name}_{c}") for c in ("day", "i", "j") for name, f in (("least", F.min), ("most", F.max))]
    files = rows.groupBy("file").agg(*ranges)
    total = files.agg(F.count("*").alias("files"))

    days = rows.groupBy("day").agg(F.count("*").alias("rows")).where("day IS NOT NULL")
    on_day = files.select(F.explode(F.sequence("least_day", "most_day")).alias("day")).groupBy("day").agg(F.count("*").alias("files_read"))
    cells = rows.where("i IS NOT NULL AND j IS NOT NULL").groupBy("i", "j").agg(F.count("*").alias("rows"))
    reached = files.select(F.explode(F.sequence("least_i", "most_i")).alias("i"), "least_j", "most_j")
    in_cell = cells.join(reached, "i").where(F.col("j").between(F.col("least_j"), F.col("most_j"))).groupBy("i", "j", "rows").agg(F.count("*").alias("files_read"))

    by_day = days.join(on_day, "day").select(F.lit("day").alias("kind"), F.col("day").cast("string").alias("window"), "rows", "files_read")
    by_cell = in_cell.select(F.lit("area").alias("kind"), F.concat_ws(",", "i", "j").alias("window"), "rows", "files_read")
    return by_day.unionByName(by_cell).join(F.broadcast(total)).select("kind", "window", "rows", "files", "files_read")
