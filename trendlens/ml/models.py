"""Classifier construction with the penalties and defaults the jobs promise.

Penalised objectives are stated per row sum: ``sum(loss) + 1/(2C) * |w|^2``.
MLlib minimises ``mean(loss) + regParam/2 * |w|^2``, so ``regParam = 1/(C n)``
with ``standardization=False`` gives the same optimum on unscaled features.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
)

MAX_TREE_DEPTH = 30  # as deep as the trees MLlib grows
# Training rows per partition.  Iterative fits run one job per step over every
# partition, so partitions much smaller than this only add tasks.
ROWS_PER_PARTITION = 20_000


def training_partitions(n_rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Partitions for a training set of ``n_rows`` rows: one per ``rows_per_partition``."""
    return max(1, -(-int(n_rows) // rows_per_partition))


def usable_depth(depth: int | None) -> int:
    """The requested tree depth, capped at the engine's largest allowed depth."""
    if depth is None:
        return MAX_TREE_DEPTH
    return min(int(depth), MAX_TREE_DEPTH)


def logistic_regression(n_train: int, C: float = 1.0, family: str = "auto",
                        max_iter: int = 100, tol: float = 1e-6,
                        features_col: str = "features", label_col: str = "label") -> LogisticRegression:
    return LogisticRegression(
        featuresCol=features_col, labelCol=label_col, family=family,
        regParam=1.0 / (C * max(n_train, 1)), elasticNetParam=0.0, standardization=False,
        fitIntercept=True, maxIter=max_iter, tol=tol,
    )


def naive_bayes(smoothing: float = 1.0, features_col: str = "features",
                label_col: str = "label") -> NaiveBayes:
    return NaiveBayes(featuresCol=features_col, labelCol=label_col, smoothing=smoothing,
                      modelType="multinomial")


def gradient_boosting(seed: int = 42, features_col: str = "features",
                      label_col: str = "label") -> GBTClassifier:
    return GBTClassifier(featuresCol=features_col, labelCol=label_col, seed=seed)
