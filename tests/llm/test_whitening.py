"""Whitening against a covariance of all rows, copies included."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from velolake.llm import whitening

SCHEMA = "vec_id long, vector array<float>, n string, component string, copies int, weight int, scores string"


def vectors():
    rng = random.Random(2)
    rows = [[rng.gauss(0, 1) * (i + 1) for i in range(12)] for _ in range(300)]
    return rows + [rows[0]] * 150 + [rows[1]] * 3


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "n", "c", 1, 2, "s") for i, v in enumerate(rows)], SCHEMA).repartition(4)


def on_grid(rows):
    return np.array([[math.floor(float(np.float32(c)) * 1024) + 100_000 for c in v] for v in rows])


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_whitening_matches_all_rows(spark, weigh_copies):
    odd = [None, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [], [1.0, 2.0]]
    rows = frame(spark, [*vectors(), *odd]).withColumn("x", whitening.on_grid("vector", 1024, 100_000))
    found = whitening.whiten(rows, weigh_copies=weigh_copies).orderBy("vec_id", "component").toPandas()
    x = on_grid(vectors())
    assert found["vec_id"].tolist() == np.repeat(np.arange(len(x)), 8).tolist()
    assert found["component"].tolist() == [*range(1, 9)] * len(x)

    fitted = x if weigh_copies else np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    variances, components = np.linalg.eigh(np.cov(fitted.T, bias=True))
    want = (x - sums / n) @ components[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    got = found["whitened"].to_numpy().reshape(len(x), 8)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(found["explained"][:8], variances[::-1][:8] / variances.sum())
    assert found["n"].unique().tolist() == [n]
    exact = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, sums, strict=True)) for v in x]
    assert found["deviation"][::8].tolist() == exact
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9


def test_rare_and_frequent_vectors_all_return(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FREQUENT", 5)
    rows = frame(spark, vectors()).withColumn("x", whitening.on_grid("vector", 1024))
    assert whitening.whiten(rows, components=2).groupBy("vec_id").count().where("count = 2").count() == len(vectors())


def test_vectors_without_variance_give_no_rows(spark):
    for rows in ([], [None], [[1.0, 2.0]] * 5):
        assert whitening.whiten(frame(spark, rows).withColumn("x", whitening.on_grid("vector", 1024))).isEmpty()
    flat = frame(spark, [[1.0, float(i), 2.0] for i in range(9)]).withColumn("x", whitening.on_grid("vector", 1024))
    assert whitening.whiten(flat).agg(F.max("component"), F.count("*")).first() == (1, 9)


def test_a_deviation_beyond_64_bits_is_null():
    model = whitening.Whitening(10**9, np.array([0, 0]), np.eye(2), np.ones(2), np.ones(2))
    assert model.spread(np.array([[1, 2], [10, 0]])).to_pylist() == [5 * 10**18, None]
