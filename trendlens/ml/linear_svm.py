"""Linear support vector machines with squared hinge loss, one class against the rest.

Every fit of a search (class, penalty and held-out fold) advances in the same pass
over the rows.  Spark adds up losses and gradients; only those sums, whose number
does not depend on the rows, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY = 10
NO_FOLD = -1


def with_constant(features: str = "features"):
    return F.concat(vector_to_array(features), F.array(F.lit(1.0)))


def arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    return x, batch.column("label").to_numpy(), batch.column("fold").to_numpy()


def loss_sums(rows: DataFrame, weights: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared hinge loss and its gradient for ``weights`` (fit, class, feature).

    Fit i leaves out the rows of fold ``held[i]``.
    """
    fits, classes, width = weights.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((fits * classes, width + 1))
        for batch in batches:
            x, label, fold = arrays(batch)
            side = np.where(label[:, None] == np.arange(classes), 1.0, -1.0)[:, None, :]
            margin = (x @ weights.reshape(-1, width).T).reshape(-1, fits, classes)
            gap = np.maximum(0, 1 - side * margin) * (fold[:, None] != held)[:, :, None]
            total[:, :-1] -= 2 * (gap * side).reshape(len(x), -1).T @ x
            total[:, -1] += np.square(gap).sum(axis=0).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    sums = rows.mapInArrow(add_up, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(fits * classes * (width + 1))
    total[sums["cell"].to_numpy(np.int64)] = sums["value"]
    total = total.reshape(fits, classes, width + 1)
    return total[..., -1], total[..., :-1]


def downhill(gradient: np.ndarray, history: list[tuple], scale: np.ndarray) -> np.ndarray:
    """The limited-memory quasi-Newton direction of every fit and class."""
    way, parts = gradient.copy(), []
    for step, change, rate in reversed(history):
        part = rate * (step * way).sum(axis=-1, keepdims=True)
        way -= part * change
        parts.append(part)
    way *= scale
    for (step, change, rate), part in zip(history, reversed(parts)):
        way += step * (part - rate * (change * way).sum(axis=-1, keepdims=True))
    return -way


def fit_weights(rows: DataFrame, classes: int, width: int, penalties: Sequence[float], held: Sequence[int],
                tolerance: float = 1e-6) -> np.ndarray:
    """Weights (fit, class, feature) that minimise |w|^2 / 2 + C * sum of squared hinge losses.

    ``rows`` has x (features and a constant 1, whose weight is penalised too), label
    and fold.  Each fit runs until its gradient has shrunk by ``tolerance``; later passes leave it out.
    """
    C, held = np.array(penalties, float)[:, None], np.array(held)

    def evaluate(w: np.ndarray, fits: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        loss, gradient = loss_sums(rows, w, held[fits])
        return (C[fits] * loss + np.square(w).sum(axis=-1) / 2)[..., None], C[fits][..., None] * gradient + w

    def norm(v: np.ndarray) -> np.ndarray:
        return np.sqrt(np.square(v).sum(axis=-1, keepdims=True))

    w = np.zeros((len(C), classes, width))
    value, gradient = evaluate(w)
    goal = tolerance * norm(gradient)
    scale = 1 / np.maximum(norm(gradient), 1e-300)
    history: list[tuple] = []
    way, length = downhill(gradient, history, scale), np.ones_like(value)
    while (moving := (norm(gradient) > goal) & (length > 1e-12)).any():
        step = np.where(moving, length * way, 0)
        new_value, new_gradient = value.copy(), gradient.copy()
        going = moving.any(axis=(1, 2))
        new_value[going], new_gradient[going] = evaluate((w + step)[going], going)
        slope = (gradient * step).sum(axis=-1, keepdims=True)
        better = moving & (new_value <= value + 1e-4 * slope + 1e-14 * np.abs(value))
        change = new_gradient - gradient
        bend = (step * change).sum(axis=-1, keepdims=True)
        curved = better & (bend > 0)
        rate = np.where(curved, 1 / np.where(curved, bend, 1), 0)
        scale = np.where(curved, bend / np.where(curved, np.square(change).sum(axis=-1, keepdims=True), 1), scale)
        history = [*history[1 - HISTORY :], (step, change, rate)]
        w, value = np.where(better, w + step, w), np.where(better, new_value, value)
        gradient = np.where(better, new_gradient, gradient)
        way = np.where(better, downhill(gradient, history, scale), way)
        length = np.where(better, 1.0, np.where(moving, length / 2, length))
    return w


@dataclass
class LinearSvmModel:
    """Predicts the class with the largest decision value."""

    weights: np.ndarray

    def transform(self, rows: DataFrame) -> DataFrame:
        weights = self.weights

        @F.pandas_udf("double")
        def best_class(x: pd.Series) -> pd.Series:
            return pd.Series((np.stack(x) @ weights.T).argmax(axis=1).astype(float)) if len(x) else pd.Series([], dtype=float)

        return rows.withColumn("prediction", best_class(with_constant()))


@dataclass
class LinearSvm:
    """One-against-the-rest classifier of ``label`` (0 to classes - 1) on ``features``."""

    classes: int
    C: float = 1.0

    def fit(self, train: DataFrame) -> LinearSvmModel:
        rows = prepared_rows(train.withColumn("fold", F.lit(0)))
        weights = fit_weights(rows, self.classes, row_width(rows), [self.C], [NO_FOLD])[0]
        rows.unpersist()
        return LinearSvmModel(weights)


def prepared_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        with_constant().alias("x"), F.col("label").cast("int"), F.col("fold").cast("int")
    ).persist(StorageLevel.MEMORY_AND_DISK)


def row_width(rows: DataFrame) -> int:
    first = rows.select(F.size("x")).first()
    return first[0] if first else 1


def fold_accuracies(folded: DataFrame, classes: int, penalties: Sequence[float], folds: int) -> np.ndarray:
    """Accuracy (penalty, fold) on each fold of the classifier fitted on the other folds."""
    rows = prepared_rows(folded)
    held = np.tile(np.arange(folds), len(penalties))
    weights = fit_weights(rows, classes, row_width(rows), np.repeat(penalties, folds), held)

    def count_right(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, label, fold = arrays(batch)
            for i, w in enumerate(weights):
                own = fold == held[i]
                right = int(((x[own] @ w.T).argmax(axis=1) == label[own]).sum())
                yield pa.RecordBatch.from_pylist([{"fit": i, "right": right, "n": int(own.sum())}])

    counts = rows.mapInArrow(count_right, "fit long, right long, n long").groupBy("fit").agg(F.sum("right"), F.sum("n")).collect()
    rows.unpersist()
    result = np.zeros(len(held))
    for fit, right, n in counts:
        result[fit] = right / n if n else 0.0
    return result.reshape(len(penalties), folds)
