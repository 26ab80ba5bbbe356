"""Labelled rows that models are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A model is fitted on this many labelled documents at most.
FIT_ROWS = 12_000


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from every fit: a quarter of all, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def drawn(labelled: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """An even draw of at most ``rows`` rows, the same each time."""
    return labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def drawn_of_each(labelled: DataFrame, label: str, rows: int) -> DataFrame:
    """An even draw of at most ``rows`` rows of each label, the same each time.

    The rows with the least hashes are drawn. By the number of rows of a label it is known how far
    down its hashes need to be looked at, so only about twice the drawn rows come together in one task.
    """
    # From 0 to 1, evenly spread over the documents.
    place = F.xxhash64("doc_id").cast("double") / 2.0**64 + 0.5
    counts = labelled.groupBy(label).agg(F.count("*").alias("rows_of_label"))
    # The counts are as few as the labels that a model can learn.
    near = labelled.join(F.broadcast(counts), label).where(place * F.col("rows_of_label") <= 2 * rows + 100)
    rank = F.row_number().over(Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= rows).select(*labelled.columns)
