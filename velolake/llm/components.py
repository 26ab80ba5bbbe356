"""Connected components of a graph given by its links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.session import new_run_dir


def components(links: DataFrame) -> DataFrame:
    """The ``component`` of every ``node`` of the links (a, b): its smallest node.

    In turns, every node hands its larger neighbours, and then its smaller ones,
    to the smallest node that it knows, until each component is a star. The
    links of each turn are written, so a lost executor costs one turn at most.
    """
    spark = links.sparkSession
    path, before, turn = new_run_dir(spark, "components"), None, 0
    while True:
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(f"{path}/{turn}")
        links = spark.read.parquet(f"{path}/{turn}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, turn = state, turn + 1
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("least"))
        links = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = links.where("a != b").distinct()
        least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        links = links.join(least, F.col("a") == F.col("node")).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number in the component of each number below ``size``, for links within one task."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new
