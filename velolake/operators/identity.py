"""Stations that went on under another id, found by where they stand and what they are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.operators.rebalancing import EARTH_RADIUS, great_circle_m


def identity_links(directory: DataFrame, within_m: float = 50, least_similarity: float = 0.5) -> DataFrame:
    """Pairs of stations of which one was last seen before the other appeared, close by and with a similar name.

    ``directory`` is a :func:`velolake.operators.feeds.station_directory`. Names are as similar as the
    share of their distinct words that both have; case and punctuation do not matter, and a name without
    words is like no other. A station may have several predecessors or successors.

    Space is cut into cubes as wide as the distance, so only stations of neighbouring cubes are compared.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("name"), F.lit(r"([\p{L}\p{Nd}]+)")))
    placed = directory.where("latitude IS NOT NULL AND longitude IS NOT NULL").withColumn("words", words).where(F.size("words") > 0)
    old = placed.select(F.col("station_id").alias("old_station_id"), "latitude", "longitude", F.col("words").alias("old_words"), "last_seen", *_cube(within_m))
    new = placed.select(
        F.col("station_id").alias("new_station_id"),
        F.col("latitude").alias("to_latitude"),
        F.col("longitude").alias("to_longitude"),
        F.col("words").alias("new_words"),
        "first_seen",
        *_cube(within_m),
    )
    for side in ("x", "y", "z"):
        new = new.withColumn(side, F.explode(F.array(*(F.col(side) + i for i in (-1, 0, 1)))))
    pairs = old.join(new, ["x", "y", "z"]).where("last_seen < first_seen").withColumn("distance_m", great_circle_m())
    both = F.size(F.array_intersect("old_words", "new_words"))
    pairs = pairs.withColumn("name_similarity", both / F.size(F.array_union("old_words", "new_words")))
    return pairs.where((F.col("distance_m") <= within_m) & (F.col("name_similarity") >= least_similarity)).select(
        "old_station_id", "new_station_id", "distance_m", "name_similarity"
    )


def _cube(width: float) -> list[Column]:
    """The cube that a position on the globe lies in. Straight lines are shorter than the way around, so none is missed."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    places = {"x": F.cos(latitude) * F.cos(longitude), "y": F.cos(latitude) * F.sin(longitude), "z": F.sin(latitude)}
    return [F.floor(place * EARTH_RADIUS / width).alias(name) for name, place in places.items()]
