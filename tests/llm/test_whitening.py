"""Whitened embeddings against numpy, on small vectors made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellpulse.llm import whitening
from cellpulse.llm.whitening import whiten

random = np.random.default_rng(13)
NAMES = "vec_id int, embedding array<float>, n string, k1 int"


def plain(vectors, weights_of_copies=False):
    """Steps of each vector, and the whitened values, deviations and shares of the variance."""
    steps = np.floor(np.asarray(vectors, np.float32).astype(float) * 256).astype(np.int64)
    distinct, which, copies = np.unique(steps, axis=0, return_inverse=True, return_counts=True)
    weight = copies if weights_of_copies else np.ones(len(distinct), np.int64)
    total, sums = weight.sum(), weight @ distinct
    centred = distinct - sums / total
    covariance = (centred * weight[:, None]).T @ centred / total
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    deviation = ((total * distinct - sums) ** 2).sum(axis=1)
    return total, (centred @ axes / np.sqrt(values))[which.ravel()], deviation[which.ravel()], values / np.trace(covariance)


def made_up(count, entries=6):
    vectors = random.normal(0, np.linspace(0.3, 2, entries), (count, entries)).astype(np.float32)
    vectors[: count // 3] = vectors[0]  # a third of all rows are copies of one vector
    return vectors


@pytest.mark.parametrize("count_copies", [False, True])
def test_equals_numpy(spark, monkeypatch, count_copies):
    monkeypatch.setattr(whitening, "HEAVY", 20)
    vectors = made_up(300)
    rows = [(None if i % 50 == 7 else i // 2, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    odd = [(900, None, "x", 1), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x", 1), (902, [float("nan")] * 6, "x", 1),
           (903, [float("inf")] * 6, "x", 1), (904, [], "x", 1), (905, [1.0], "x", 1)]
    table = spark.createDataFrame(rows + odd, NAMES)
    found = whiten(table, count_copies=count_copies).toPandas()
    total, whitened, deviation, explained = plain(vectors, count_copies)
    assert len(found) == 300 and set(found.n) == {total}
    assert sorted(found.deviation) == sorted(deviation)
    np.testing.assert_allclose(found.explained[0], explained, rtol=1e-9)
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    mine = np.abs(np.array(found.whitened.tolist()))  # signs are free
    ids = [r[0] if r[0] is not None else -1 for r in rows]
    order = np.lexsort((deviation, ids))
    got = np.lexsort((found.deviation, found.vec_id.fillna(-1)))
    np.testing.assert_allclose(mine[got], np.abs(whitened)[order], atol=1e-8)


def test_values_of_every_width(spark):
    vectors = [[3e38, -3e38], [1e15, -1e15], [1e6, 2.0], [200.0, 1.0], [0.25, -0.25], [-0.0, 0.0], [0.0, 0.001]]
    found = whiten(spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id int, embedding array<double>"))
    rows = {r["vec_id"]: r for r in found.collect()}
    assert len(rows) == 7 and rows[0]["n"] == 6  # the last two are equal after rounding
    assert rows[5]["whitened"] == rows[6]["whitened"]
    assert rows[0]["deviation"] is None  # beyond 64 bits


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "x", 1), (2, [1.0, 2.0], "x", 1)], NAMES)
    rows = whiten(table).collect()
    assert [r["whitened"] for r in rows] == [[None, None]] * 2
    assert [(r["n"], r["deviation"], r["explained"], r["identity_error"]) for r in rows] == [(1, 0, [None, None], 0.0)] * 2
    assert whiten(table.limit(0)).count() == 0
    assert whiten(table.withColumn("embedding", F.lit(None).cast("array<float>"))).count() == 0
