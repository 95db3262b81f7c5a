"""Whitened components, against sums in Python's whole numbers."""

import math
from collections import defaultdict

import numpy as np
import pytest

from postlake.llm import whitening


def whole(vector):
    return [math.floor(64 * c) + 1_000_000 for c in vector]


@pytest.mark.parametrize("scale", [0.3, 1e7])
def test_cross_products_are_exact(scale):
    rng = np.random.default_rng(2)
    values = (rng.normal(size=(130, 5)) * scale * 64).astype(np.int64) - 10
    want = [[sum(int(a) * int(b) for a, b in zip(values[:, i], values[:, j])) for j in range(5)] for i in range(5)]
    assert whitening.cross_products(values).tolist() == want


def test_components_are_white(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    vectors[7] = vectors[8]
    odd = [(900, None), (901, []), (902, [1.0, None] * 3), (903, [float("nan")] * 6), (904, [float("-inf")] * 6)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id int, embedding array<float>").selectExpr("*", "1 AS n").repartition(4)
    found = defaultdict(dict)
    for r in whitening.whiten(table, components=4).collect():
        found[r.vec_id][r.component] = r
    exact = [whole(v.tolist()) for v in vectors]
    sums = [sum(column) for column in zip(*exact)]
    assert sorted(found) == list(range(300)) and all(sorted(own) == [1, 2, 3, 4] for own in found.values())
    for i, x in enumerate(exact):
        assert {(r.n, int(r.deviation)) for r in found[i].values()} == {(300, sum((300 * a - s) ** 2 for a, s in zip(x, sums)))}
    white = np.array([[found[i][k].whitened for k in range(1, 5)] for i in range(300)])
    assert np.abs(white.T @ white / 300 - np.eye(4)).max() < 1e-9 and found[0][1].identity_error < 1e-9
    values = np.linalg.eigvalsh(np.cov(np.array(exact, float).T, bias=True))[::-1]
    assert [found[0][k].explained for k in range(1, 5)] == pytest.approx((values / values.sum())[:4].tolist())


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert whitening.whiten(empty).count() == 0
    # Made-up vectors without variance in some directions, of huge entries, and of another length.
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0, 4.0, 3.0]), (2, [1.0, 4.0, 3.0]), (3, [1e300, 5.0]), (4, [-1e300, 5.0]), (5, [9.0])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    by_key = defaultdict(list)
    for r in found:
        by_key[r.vec_id].append(r)
    assert {k: len(v) for k, v in by_key.items()} == {1: 3, 2: 6, 3: 2, 4: 2, 5: 1}
    first = sorted(by_key[1], key=lambda r: r.component)
    assert abs(first[0].whitened) == pytest.approx(2**0.5) and first[1].whitened is None and first[0].explained == pytest.approx(1)
    assert abs(by_key[3][0].whitened or by_key[3][1].whitened) == pytest.approx(1)
    assert by_key[5][0].whitened is None and by_key[5][0].deviation == 0
