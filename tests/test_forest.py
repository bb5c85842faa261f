"""Forests on small rows made up here: parts, smaller forests, folds, votes and saving."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from trendlens.ml import forest


@pytest.fixture(scope="module")
def rows(spark):
    random = np.random.default_rng(5)
    x = np.round(random.random((400, 6)) * (random.random((400, 6)) < 0.5), 3)
    label = (x[:, 0] > 0.4) + (x[:, 1] > x[:, 2]) + (random.random(400) < 0.1)
    made = [(i, i % 3, float(c), Vectors.dense(v)) for i, (c, v) in enumerate(zip(label, x))]
    return spark.createDataFrame(made, ["snapshot_id", "fold", "label", "features"]).repartition(3).cache()


def answers(model, rows):
    return {r.snapshot_id: r.prediction for r in model.transform(rows).collect()}


def test_trees_grown_in_parts_equal_trees_grown_whole(rows):
    """Large nodes are cut by summed counts, so no task gets a tree's whole sample."""
    edges = forest.feature_edges(rows)
    binned = forest.Forest(4).rows(rows, edges)
    found = []
    for part_rows in (40, None):
        trees = forest.grow_trees(binned, 6, 4, 8, 30, 11, part_rows=part_rows)
        model = forest.ForestModel(trees, edges, 4)._set(numTrees=8, maxDepth=30, seed=11)
        found.append((trees.count(), answers(model, rows)))
    (parts, in_parts), (trees, whole) = found
    assert parts > 3 * trees == 24
    assert in_parts == whole and set(whole) == set(range(400))
    right = {r.snapshot_id: r.label for r in rows.collect()}
    assert np.mean([whole[i] == right[i] for i in right]) > 0.9


def test_search_equals_a_fit_for_each_size_and_fold(rows):
    sizes = [(3, 2), (3, 30), (9, 2), (9, 30)]
    found = forest.fold_accuracies(rows, 4, sizes, 3)
    edges = forest.feature_edges(rows)
    for i, (num_trees, depth) in enumerate(sizes):
        binned = forest.Forest(4).rows(rows.where("fold != 1"), edges)
        trees = forest.grow_trees(binned, 6, 4, num_trees, depth, 11)
        model = forest.ForestModel(trees, edges, 4)._set(numTrees=num_trees, maxDepth=depth, seed=11)
        share = model.transform(rows.where("fold = 1")).agg(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0]
        assert found[i, 1] == pytest.approx(share)


def test_best_cut_matches_brute_force():
    random = np.random.default_rng(3)
    node, bins, label = random.integers(0, 5, 200), random.integers(0, 4, 200), random.integers(0, 3, 200)
    weight = random.integers(1, 4, 200)
    totals = np.bincount(node * 3 + label, weight, 15).reshape(5, 3)
    purity, cut = forest.best_cut(node, bins, label, weight, totals)
    for n in range(5):
        def side(mask):
            counts = np.bincount(label[mask & (node == n)], weight[mask & (node == n)], 3)
            return (counts**2).sum() / counts.sum()
        scores = [side(bins <= b) + side(bins > b) for b in range(3)]
        assert purity[n] == pytest.approx(max(scores)) and cut[n] == int(np.argmax(scores))


def test_plain_tree_fits_every_row(rows):
    """A decision tree sees each row once and all features, so it tells all different rows apart."""
    edges = forest.feature_edges(rows)
    binned = forest.Forest(4).rows(rows, edges)
    found = []
    for part_rows in (40, None):
        trees = forest.grow_trees(binned, 6, 4, 1, 30, 11, part_rows=part_rows, plain=True)
        found.append(answers(forest.ForestModel(trees, edges, 4)._set(numTrees=1, maxDepth=30, seed=11), rows))
    assert found[0] == found[1]
    votes = {}
    for r in binned.collect():
        votes.setdefault(bytes(r.bins), []).append((r.key, r.label))
    for same in votes.values():
        labels = [label for _, label in same]
        assert all(labels.count(found[0][key]) == max(map(labels.count, labels)) for key, _ in same)


def test_decision_tree_keeps_no_nodes_on_the_driver():
    from trendlens.plans import category_models as cm

    data = cm.TextData(None, None, [1, 2], None, None)
    assert cm.estimator("decision_tree", data, 10) == forest.Forest(2, 1, 30, cm.SEED, plain=True)


def test_tried_features_of_a_row_are_read_together():
    random = np.random.default_rng(2)
    bins, row = random.integers(0, 9, (30, 50), np.uint8), random.integers(0, 30, 70)
    node, tried = random.integers(0, 4, 70), np.array([random.permutation(50)[:40] for _ in range(4)])
    found = list(forest.tried_columns(row, node, bins, np.arange(30), np.arange(30), tried))
    assert len(found) == 40 > forest.FEATURES_AT_ONCE
    for i, (_, column, label, _) in enumerate(found):
        assert (column == bins[row, tried[node, i]]).all() and (label == row).all()
