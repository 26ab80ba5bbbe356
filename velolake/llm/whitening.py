"""Whitening of vectors whose entries are integers, such as embeddings rounded to a grid.

Equal vectors are grouped first. Sums and covariance then take each distinct
vector once, with its number of copies as weight, and so does the projection
on the components. The copies get their results back by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.session import new_run_dir

#: A vector with more than one in so many of all rows is joined by broadcast; there are at most as many such vectors.
FREQUENT = 1000


@dataclass
class Whitening:
    """Components of weighted vectors, and what each needs to give scores of variance one."""

    #: The weight of all vectors and their weighted sum in each dimension, both exact.
    weight: int
    sums: np.ndarray
    #: One column for each component, by falling variance, and their shares of the whole variance.
    components: np.ndarray
    explained: np.ndarray
    deviations: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The whitened components of each row of ``x``."""
        return centred(x, self.weight, self.sums) @ self.components / self.deviations

    def spread(self, x: np.ndarray) -> pa.Array:
        """For each row the squared length of ``weight * x - sums``, exactly; null where it does not fit 64 bits."""
        away = self.weight * x - self.sums
        fits = np.square(away.astype(float)).sum(axis=1) < 9.2e18
        return pa.array(np.square(away).sum(axis=1), mask=~fits)


def on_grid(vector: Column | str, steps: int, shift: int = 0) -> Column:
    """A vector as integers, ``steps`` to one, plus ``shift``; null if it is null or has null or non-finite entries."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    double = vector.cast("array<double>")
    whole = F.forall(double, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(whole, F.transform(double, lambda c: F.floor(c * steps) + shift))


def whiten(vectors: DataFrame, x: str = "x", components: int = 8, weigh_copies: bool = True) -> DataFrame:
    """One row for every vector and component, with the vector's whitened score.

    ``x`` is an array of integers. The rows keep their other columns and get
    ``component`` (from 1, by falling variance), ``whitened``, ``explained`` (the
    component's share of the variance), ``n`` (the weight of all vectors),
    ``deviation`` (:meth:`Whitening.spread`) and ``identity_error``, by how much the
    scores' covariance differs from the identity at most. They replace columns of
    these names. With ``weigh_copies`` every row counts in sums and covariance,
    otherwise every distinct vector counts once.

    Null vectors are left out, and so are those of another length than most.
    Components without variance are too, so equal vectors alone give no rows.
    """
    spark = vectors.sparkSession
    added = ["component", "whitened", "explained", "n", "deviation", "identity_error"]
    others = [c for c in vectors.columns if c not in (x, *added)]
    rows = vectors.where(F.col(x).isNotNull()).select(F.col(x).cast("array<long>").alias("x"), F.struct(*others).alias("row"))
    path = new_run_dir(spark, "whitening")
    rows.groupBy("x").agg(F.count("*").alias("copies")).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    usual = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows")).orderBy(F.desc("rows"), F.desc("length")).first()
    distinct = distinct.where(F.size("x") == (usual.length if usual else 0)).withColumn("weight", F.col("copies") if weigh_copies else F.lit(1).cast("long"))
    model = fit(distinct, components)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch["x"])
            scores = pa.array(list(model.scores(values)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, model.spread(values), scores], [*batch.schema.names, "deviation", "scores"])

    distinct.mapInArrow(scored, "x array<long>, copies long, weight long, deviation long, scores array<double>").write.parquet(f"{path}/scored")
    scored_once = spark.read.parquet(f"{path}/scored")
    found = covariance(scored_once, "scores", model.weight, np.zeros(len(model.deviations)))
    error = float(np.abs(found - np.eye(len(found))).max(initial=0))

    results = scored_once.select("x", "deviation", "scores", (F.col("copies") * FREQUENT > (usual.rows if usual else 0)).alias("frequent"))
    frequent = F.broadcast(results.where("frequent"))
    joined = rows.join(frequent, "x").unionByName(rows.join(frequent, "x", "left_anti").join(results.where("not frequent"), "x"))
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (
        joined.select("row.*", F.col("x").alias(x), "deviation", F.posexplode("scores").alias("component", "whitened"))
        .withColumn("explained", F.get(shares, "component"))
        .withColumn("component", F.col("component") + 1)
        .withColumn("n", F.lit(model.weight).cast("long"))
        .withColumn("identity_error", F.lit(error))
    )


def fit(distinct: DataFrame, components: int) -> Whitening:
    """The components of distinct vectors ``x`` with their ``weight``.

    The driver gets sums over all vectors only: one for each dimension and for each pair of them.
    """
    totals = summed(distinct, "x", lambda x, weight: np.append(weight @ x, weight.sum()), "long")
    if not len(totals):
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    sums, weight = totals[:-1], int(totals[-1])
    spread = covariance(distinct, "x", weight, sums)
    variances, vectors = np.linalg.eigh(spread)
    variances, vectors = variances[::-1][:components], vectors[:, ::-1][:, :components]
    real = variances > max(variances.max(initial=0), 0) * len(spread) * np.finfo(float).eps
    return Whitening(weight, sums, vectors[:, real], variances[real] / max(np.trace(spread), 1e-300), np.sqrt(variances[real]))


def covariance(rows: DataFrame, vector: str, weight: int, sums: np.ndarray) -> np.ndarray:
    """The weighted covariance of a column of vectors, centred before they are multiplied."""

    def products(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        away = centred(x, weight, sums)
        return ((weights[:, None] * away).T @ away).ravel()

    found = summed(rows, vector, products, "double")
    return found.reshape(len(sums), len(sums)) / weight if len(found) else np.zeros((0, 0))


def centred(x: np.ndarray, weight: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean. Integers lose nothing: the mean's whole part goes first."""
    whole = sums // weight
    return (x - whole) - (sums - whole * weight) / weight


def summed(rows: DataFrame, vector: str, partial: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of an array that ``partial`` gives for some vectors and their weights."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = partial(matrix(batch[vector]), batch["weight"].to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])

    parts = rows.select(vector, "weight").mapInArrow(of_task, f"part array<{kind}>").select(F.posexplode("part"))
    return parts.groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").toPandas()["total"].to_numpy()


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
