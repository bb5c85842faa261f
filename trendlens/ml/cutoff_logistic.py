"""Logistic regression at every cut-off of an ordered table, all fitted together.

Each cut-off has a model of its own, learned from the rows before it.  A pass over the
rows gives every model the slope and curvature of its penalised loss at once, so the
number of passes is that of the slowest single fit, not of all fits one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PASSES = 100
TOLERANCE = 1e-9


def _row_sums(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log loss, its slope and its curvature (upper triangle) over some rows, in one vector."""
    score = features @ weights
    signed = np.where(labels > 0, score, -score)
    loss = np.logaddexp(0.0, -signed).sum()
    chance = np.exp(-np.logaddexp(0.0, -score))
    slope = features.T @ (chance - labels)
    curve = features.T @ (features * (chance * (1 - chance))[:, None])
    return np.concatenate([[loss], slope, curve[np.triu_indices(len(weights))]])


def _sums_by_cutoff(rows: DataFrame, models: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """The sums of every model over all rows before its cut-off."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            at, labels = batch.column("at").to_numpy(), batch.column("label").to_numpy()
            features = batch.column("features").flatten().to_numpy().reshape(len(at), -1)
            features = np.column_stack([np.ones(len(at)), features])
            for cutoff, weights in models.items():
                before = at < cutoff
                if before.any():
                    total[cutoff] = total.get(cutoff, 0) + _row_sums(features[before], labels[before], weights)
        for cutoff, sums in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(sums), cutoff)), pa.array(np.arange(len(sums))), pa.array(sums)],
                names=["cutoff", "i", "total"],
            )

    parts = rows.mapInArrow(work, "cutoff long, i long, total double")
    found: dict[int, np.ndarray] = {}
    size = len(next(iter(models.values())))
    for r in parts.groupBy("cutoff", "i").agg(F.sum("total").alias("total")).collect():
        found.setdefault(r.cutoff, np.zeros(1 + size + size * (size + 1) // 2))[r.i] = r.total
    return found


def fit_before_cutoffs(rows: DataFrame, cutoffs: list[int], n_features: int, C: float = 1.0) -> dict[int, np.ndarray]:
    """Intercept and coefficients of each cut-off, learned from the ``rows`` (at, label, features) before it.

    They minimise the summed log loss plus |coefficients|^2 / (2 C), by Newton steps that are
    halved while the loss rises.  Every cut-off needs some earlier row.
    """
    size = n_features + 1
    penalty = np.full(size, 1.0 / C)
    penalty[0] = 0.0
    trial = {c: np.zeros(size) for c in cutoffs}
    best: dict[int, tuple[float, np.ndarray, np.ndarray]] = {}
    done: dict[int, np.ndarray] = {}
    for _ in range(MAX_PASSES):
        if not trial:
            return done
        for cutoff, sums in _sums_by_cutoff(rows, trial).items():
            weights = trial[cutoff]
            loss = sums[0] + (penalty * weights**2).sum() / 2
            if cutoff in best and loss > best[cutoff][0] * (1 + 1e-12):
                step = best[cutoff][2] / 2
                best[cutoff] = (*best[cutoff][:2], step)
            else:
                curve = np.zeros((size, size))
                curve[np.triu_indices(size)] = sums[1 + size:]
                curve = np.triu(curve) + np.triu(curve, 1).T + np.diag(penalty)
                step = -np.linalg.lstsq(curve, sums[1:1 + size] + penalty * weights, rcond=None)[0]
                best[cutoff] = (loss, weights, step)
            trial[cutoff] = best[cutoff][1] + step
            if np.abs(step).max() <= TOLERANCE * (1 + np.abs(best[cutoff][1]).max()):
                done[cutoff] = trial.pop(cutoff)
    raise RuntimeError(f"logistic regression did not converge before {sorted(trial)}")
