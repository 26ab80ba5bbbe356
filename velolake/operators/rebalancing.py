"""Where to take bikes from for stations that are often empty.

The nearest source is found by narrowing down cells, not by pairing stations.
Every cell with sources is known by one of them. A cell stays in the search
while one of its sources could still be nearest, and is then divided further.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS = 6371008.8
#: Positions outside of this box, in degrees, are taken for errors.
SOUTH, NORTH, WEST, EAST = 40.4, 40.9, -74.3, -73.7
#: How often cells are divided, each time into 4 by 4.
LEVELS = 5
#: Sources whose distances differ by no more than this, in metres, are equally near.
EQUALLY_NEAR = 0.001

WEEK = ["week_start", "network_id"]


def placed_stations(weekly: DataFrame, master: DataFrame) -> DataFrame:
    """The weeks in which a station is often empty or often full, not both, with its newest position in the box.

    Write the result before :func:`nearest_sources` reads it, as it is read several times.
    """
    inside = F.col("latitude").between(SOUTH, NORTH) & F.col("longitude").between(WEST, EAST)
    newest = master.filter(inside).groupBy("network_id", "station_id").agg(F.max(F.struct("timestamp", "latitude", "longitude")).alias("newest"))
    positions = newest.select("network_id", "station_id", "newest.latitude", "newest.longitude")
    one_sided = weekly.filter("is_frequently_empty != is_frequently_full")
    return one_sided.select(*WEEK, "station_id", "is_frequently_empty", "avg_free_bikes").join(positions, ["network_id", "station_id"], "left")


def nearest_sources(stations: DataFrame) -> DataFrame:
    """For each often empty station and week, the nearest often full one of its network; null if there is none."""
    short = stations.filter("is_frequently_empty").select(*WEEK, "station_id", "latitude", "longitude")
    # Of sources at one position only the least id can be chosen.
    sources = (
        stations.filter("NOT is_frequently_empty AND latitude IS NOT NULL")
        .groupBy(*WEEK, F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude"))
        .agg(F.min(F.struct(F.col("station_id").alias("source_station_id"), F.col("avg_free_bikes").alias("source_avg_free_bikes"))).alias("source"))
        .withColumns({"x": _cell("to_longitude", WEST, EAST), "y": _cell("to_latitude", SOUTH, NORTH)})
    )
    point = [*WEEK, "latitude", "longitude"]
    nearest = F.min("distance_m").over(Window.partitionBy(*point))
    search = short.filter("latitude IS NOT NULL").select(*point).distinct().withColumns({"in_x": F.lit(0), "in_y": F.lit(0)})
    for level in range(1, LEVELS + 1):
        x, y = (F.shiftright(c, 2 * (LEVELS - level)) for c in ("x", "y"))
        cells = sources.groupBy(*WEEK, x.alias("x"), y.alias("y")).agg(F.min(F.struct("to_latitude", "to_longitude")).alias("one"))
        cells = cells.select(*WEEK, "x", "y", "one.*", F.shiftright("x", 2).alias("in_x"), F.shiftright("y", 2).alias("in_y"))
        # No two places of a cell are further apart than its height and width together.
        across = EARTH_RADIUS * math.radians(NORTH - SOUTH + EAST - WEST) / 4**level
        found = search.join(cells, [*WEEK, "in_x", "in_y"]).withColumn("distance_m", great_circle_m()).withColumn("nearest", nearest)
        found = found.filter(F.col("distance_m") <= F.col("nearest") + across + 2 * EQUALLY_NEAR)
        search = found.select(*point, F.col("x").alias("in_x"), F.col("y").alias("in_y"))
    found = search.join(sources.withColumnsRenamed({"x": "in_x", "y": "in_y"}), [*WEEK, "in_x", "in_y"])
    found = found.withColumn("distance_m", great_circle_m()).withColumn("nearest", nearest).filter(F.col("distance_m") <= F.col("nearest") + EQUALLY_NEAR)
    chosen = found.groupBy(*point).agg(F.min(F.struct("source.source_station_id", "distance_m", "source.source_avg_free_bikes")).alias("chosen"))
    return short.join(chosen, point, "left").select(*WEEK, "station_id", "chosen.source_station_id", "chosen.distance_m", "chosen.source_avg_free_bikes")


def _cell(column: str, least: float, most: float) -> Column:
    """The number of the smallest cell along one side of the box."""
    return F.least(F.floor((F.col(column) - least) / (most - least) * 4**LEVELS), F.lit(4**LEVELS - 1)).cast("int")


def great_circle_m() -> Column:
    """Great-circle distance in metres from the point to the source."""
    a, b = F.radians("latitude"), F.radians("to_latitude")
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(F.col("to_longitude") - F.col("longitude")) / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
