import math

import numpy as np
import pytest

from trendlens.llm import whitening

COLUMNS = "vec_id long, embedding array<double>, label int"


def brute(rows, most=16):
    """Every result column but ``whitened`` itself from plain Python sums, and its sizes."""
    grid = {i: tuple(math.floor(64 * c) + 1_000_000 for c in v) for i, v, _ in rows}
    fit = sorted(set(grid.values()))
    n, width = len(fit), len(fit[0])
    sums = [sum(x[d] for x in fit) for d in range(width)]
    centred = np.array([[x[d] - sums[d] / n for d in range(width)] for x in fit])
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:most]
    out = {}
    for i, x in grid.items():
        away = np.array([x[d] - sums[d] / n for d in range(width)])
        for number, k in enumerate(order, 1):
            out[i, number] = (n, sum((n * a - s) ** 2 for a, s in zip(x, sums)),
                              abs(away @ vectors[:, k]) / math.sqrt(values[k]), values[k] / values.sum())
    return out


@pytest.mark.parametrize("scale", [1.0, 3e7])
def test_components_match_plain_sums(spark, monkeypatch, scale):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 70)
    rng = np.random.default_rng(4)
    mixed = rng.normal(size=(20, 20))
    rows = [(i, (rng.normal(size=20) @ mixed * scale).tolist(), i % 3) for i in range(400)]
    rows += [(1000 + i, rows[5][1], None) for i in range(150)]
    found = whitening.whiten(spark.createDataFrame(rows, COLUMNS).repartition(5)).collect()
    want = brute(rows)
    assert len(found) == len(want) == 16 * len(rows)
    for r in found:
        n, deviation, size, share = want[r.vec_id, r.component]
        assert (r.n, int(r.deviation)) == (n, deviation)
        assert abs(r.whitened) == pytest.approx(size, rel=1e-6, abs=1e-6)
        assert r.explained == pytest.approx(share, rel=1e-9) and r.identity_error < 1e-9
    first = {r.vec_id: r.whitened for r in found if r.component == 1}
    assert len({first[1000 + i] for i in range(150)} | {first[5]}) == 1


def test_cross_products_are_exact():
    rng = np.random.default_rng(6)
    for rows, top in [(1, 1), (63, 5), (200, 1 << 12), (130, 1 << 46)]:
        values = rng.integers(0, top, (rows, 5))
        plain = values.astype(object)
        assert (whitening.cross_products(values) == plain.T @ plain).all()


def test_odd_vectors(spark):
    # Made-up vectors: unusable ones, repeats, a direction without variance, another length and a null id.
    rows = [(0, None, 1), (1, [], 1), (2, [1.0, None, 0.0], 1), (3, [float("nan"), 0.0, 0.0], 1), (4, [float("-inf"), 0.0, 0.0], 1),
            (5, [1e300, 0.0, 0.0], 1), (6, [1.0, 2.0, 5.0], 1), (6, [1.0, 2.0, 5.0], 1), (7, [3.0, 1.0, 5.0], None),
            (None, [-2.0, 7.0, 5.0], 2), (8, [1.0, 1.0], 1), (9, [2.0, 1.0], 1)]
    table = spark.createDataFrame(rows, COLUMNS)
    found = whitening.whiten(table.selectExpr("*", "'x' as grid", "1 as n")).collect()
    by_id = {i: sorted(r.component for r in found if r.vec_id == i) for i in {r.vec_id for r in found}}
    assert by_id == {6: [1, 1, 2, 2], 7: [1, 2], None: [1, 2], 8: [1], 9: [1]}
    assert {(r.vec_id, r.n) for r in found} == {(6, 3), (7, 3), (None, 3), (8, 2), (9, 2)}
    assert whitening.whiten(table.where("vec_id = 6")).count() == 0
    assert whitening.whiten(table.limit(0)).count() == 0
