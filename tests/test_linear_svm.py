"""The support vector machine against a plain solution of the same problem."""

import numpy as np
from pyspark.ml.linalg import Vectors

from trendlens.ml import linear_svm
from trendlens.ml.linear_svm import LinearSvm, fit_weights, fold_accuracies, prepared_rows


def exact_weights(x, side, C):
    """Newton's method on all rows at once, with halved steps where a full one overshoots."""
    def value(w):
        return w @ w / 2 + C * np.square(np.maximum(0, 1 - side * (x @ w))).sum()

    w = np.zeros(x.shape[1])
    for _ in range(100):
        gap = np.maximum(0, 1 - side * (x @ w))
        active = x[gap > 0]
        step = np.linalg.solve(np.eye(len(w)) + 2 * C * active.T @ active, w - 2 * C * x.T @ (gap * side))
        while value(w - step) > value(w) + 1e-12:
            step = step / 2
        w = w - step
    return w


def sample_rows(spark):
    rng = np.random.default_rng(5)
    label = rng.integers(0, 3, 240)
    x = rng.random((240, 4)) + np.eye(3, 4)[label] * 0.7
    fold = np.arange(240) % 3
    rows = [(int(a), Vectors.dense(b), int(c)) for a, b, c in zip(label, x, fold)]
    return label, np.hstack([x, np.ones((240, 1))]), fold, spark.createDataFrame(rows, ["label", "features", "fold"])


def test_every_fit_reaches_the_optimum(spark):
    label, x, fold, rows = sample_rows(spark)
    penalties, held = [10.0, 0.01, 1.0], [0, 2, -1]
    found = fit_weights(prepared_rows(rows), 3, 5, penalties, held)
    for i, (C, left_out) in enumerate(zip(penalties, held)):
        used = fold != left_out
        for c in range(3):
            expected = exact_weights(x[used], np.where(label[used] == c, 1.0, -1.0), C)
            np.testing.assert_allclose(found[i, c], expected, atol=2e-4)


def test_finished_fits_are_left_out_of_later_passes(spark, monkeypatch):
    fits, sums = [], linear_svm.loss_sums

    def counted(rows, weights, held):
        fits.append(len(weights))
        return sums(rows, weights, held)

    monkeypatch.setattr(linear_svm, "loss_sums", counted)
    fit_weights(prepared_rows(sample_rows(spark)[3]), 3, 5, [10.0, 0.01], [-1, -1])
    assert fits[0] == 2 and fits[-1] == 1


def test_predictions_and_fold_accuracies(spark):
    label, x, fold, rows = sample_rows(spark)

    def right(used, scored):
        w = np.array([exact_weights(x[used], np.where(label[used] == c, 1.0, -1.0), 1.0) for c in range(3)])
        return ((x[scored] @ w.T).argmax(axis=1) == label[scored]).mean()

    everything = np.ones(240, bool)
    predicted = LinearSvm(3).fit(rows).transform(rows)
    assert predicted.where("label = prediction").count() / 240 == right(everything, everything)
    np.testing.assert_allclose(fold_accuracies(rows, 3, [1.0], 3)[0], [right(fold != k, fold == k) for k in range(3)])


def test_training_rows_are_spread_over_tasks():
    from trendlens.ml.models import training_partitions

    assert training_partitions(2_000) == 1 and training_partitions(174_000) == 9
