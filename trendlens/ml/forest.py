"""Random forests whose trees are grown and applied in tasks and kept as a table.

Deep trees on many rows have millions of nodes.  Here they never come together in one
place: while a node's sample is large, Spark adds up the class counts that decide its
cut; once it is small enough, its rows go to one task, which grows the rest of the tree.
Each such part is one row of the tree table and knows its way from the root.  To predict,
slices of the rows meet blocks of the parts, and the votes are added up.

Samples and tried features depend only on the seed, the tree's number, the row's key and
the node's place.  So the first trees of a forest, cut at some depth, are exactly the
smaller, shallower forest with the same seed.

A plain decision tree is grown in the same way, from every row once and with every feature
tried at each node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.session import stored

BINS = 32
PART_ROWS = 200_000
PART_BYTES = 64 << 20
# A plain tree has no others beside it, so it is spread over more tasks.
PLAIN_PART_ROWS = 50_000
NODES_AT_ONCE = 200
FEATURES_AT_ONCE = 32
SLICE_ROWS = 20_000
BLOCK_NODES = 2_000_000
NO_FOLD = -1
# How often a row is drawn: Poisson with mean 1.
DRAWS = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(16)])
TREE_SCHEMA = "held int, tree int, nodes array<int>"


# Numbers that look random ------------------------------------------------------------

def mixed(*numbers) -> np.ndarray:
    """64 well mixed bits that depend on all the given whole numbers."""
    bits = np.zeros(1, np.uint64)
    for x in numbers:
        bits = (bits ^ np.atleast_1d(x).astype(np.uint64)) + np.uint64(0x9E3779B97F4A7C15)
        bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        bits = bits ^ (bits >> np.uint64(31))
    return bits


def times_drawn(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often the bootstrap sample of a tree has each row."""
    return np.searchsorted(DRAWS, (mixed(seed, tree, keys) >> np.uint64(11)) * 2.0**-53, side="right")


def tried_features(nodes: np.ndarray, width: int, plain: bool = False) -> np.ndarray:
    """For each node, as many different features as the root of their number, rounded up; all for a plain tree."""
    order, at = np.tile(np.arange(width, dtype=np.int32), (len(nodes), 1)), np.arange(len(nodes))
    if plain:
        return order
    tried = math.ceil(math.sqrt(width))
    for i in range(tried):
        other = i + (mixed(nodes, i) % np.uint64(width - i)).astype(np.int64)
        order[at, i], order[at, other] = order[at, other], order[at, i]
    return order[:, :tried]


# Growing ---------------------------------------------------------------------------------

def best_cut(node: np.ndarray, bins: np.ndarray, label: np.ndarray, weight: np.ndarray,
             totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per node, how pure the best cut of one feature leaves its sides, and the last bin of the left side.

    Purity is the sum over both sides of squared class counts by size, which is largest where
    Gini impurity is least; 0 where the feature does not vary.
    """
    nodes, classes = totals.shape
    purity, cut = np.zeros(nodes), np.zeros(nodes, np.int64)
    present = np.zeros((nodes, BINS), bool)
    present[node, bins] = True
    varies = present.sum(axis=1) > 1
    if not varies.any():
        return purity, cut
    present[~varies] = False
    rows = varies[node]
    owner, last = np.nonzero(present)
    cell = (np.cumsum(present) - 1)[node[rows] * BINS + bins[rows]]
    counts = np.bincount(cell * classes + label[rows], weight[rows], len(owner) * classes).reshape(-1, classes)
    which = np.flatnonzero(varies)
    first = np.searchsorted(owner, which)
    left = np.cumsum(counts, axis=0)
    left -= np.repeat(left[first] - counts[first], np.diff([*first, len(owner)]), axis=0)
    right = totals[owner] - left
    after = right.sum(axis=1)
    found = np.where(after > 0, np.square(left).sum(axis=1) / left.sum(axis=1) + np.square(right).sum(axis=1) / np.maximum(after, 1), 0)
    purity[which] = np.maximum.reduceat(found, first)
    place = np.where(found == purity[owner], np.arange(len(found)), len(found))
    cut[which] = last[np.minimum.reduceat(place, first)]
    return purity, cut


def best_cuts(columns: Iterator[tuple], tried: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node: whether a cut makes it purer, and the feature and last left bin of the best one."""
    best = np.square(totals).sum(axis=1) / totals.sum(axis=1) * (1 + 1e-12)
    split, feature, cut = np.zeros(len(totals), bool), np.zeros(len(totals), np.int64), np.zeros(len(totals), np.int64)
    for i, column in enumerate(columns):
        purity, last = best_cut(*column, totals)
        better = purity > best
        best, split = np.where(better, purity, best), split | better
        feature, cut = np.where(better, tried[:, i], feature), np.where(better, last, cut)
    return split, feature, cut


def tried_columns(row: np.ndarray, node: np.ndarray, bins: np.ndarray, label: np.ndarray, weight: np.ndarray,
                  tried: np.ndarray) -> Iterator[tuple]:
    """Per tried feature, what ``best_cut`` needs of the rows; some features at a time, as a row's bins lie together."""
    label, weight, start = label[row], weight[row], row[:, None] * bins.shape[1]
    for i in range(0, tried.shape[1], FEATURES_AT_ONCE):
        for column in bins.ravel()[start + tried[node, i : i + FEATURES_AT_ONCE]].T.copy():
            yield node, column, label, weight


def grow(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, classes: int, depth: int, root: int,
         plain: bool = False) -> np.ndarray:
    """All nodes (feature or -1, last left bin, left child, class) of the tree on these rows, level by level."""
    levels, size, ids = [], 0, np.array([root], np.uint64)
    row, node = np.arange(len(bins)), np.zeros(len(bins), np.int64)
    while len(ids):
        totals = np.bincount(node * classes + label[row], weight[row], len(ids) * classes).reshape(-1, classes)
        made = np.zeros((len(ids), 4), np.int32)
        made[:, 0], made[:, 3] = -1, totals.argmax(axis=1)
        levels.append(made)
        size += len(made)
        going = np.flatnonzero((totals > 0).sum(axis=1) > 1) if depth >= len(levels) and bins.shape[1] else np.array([], int)
        for choose in (True, False):
            number = np.full(len(totals), -1)
            number[going] = np.arange(len(going))
            row, node = row[number[node] >= 0], number[node][number[node] >= 0]
            totals, ids = totals[going], ids[going]
            if choose:
                places = going
                tried = tried_features(ids, bins.shape[1], plain)
                split, feature, cut = best_cuts(tried_columns(row, node, bins, label, weight, tried), tried, totals)
                going = np.flatnonzero(split)
        places, feature, cut = places[going], feature[going], cut[going]
        made[places, 0], made[places, 1], made[places, 2] = feature, cut, size + 2 * np.arange(len(going))
        node = 2 * node + (bins[row, feature[node]] > cut[node])
        ids = np.stack([mixed(ids, 0), mixed(ids, 1)], axis=1).ravel() if len(ids) else ids
    return np.concatenate(levels)


@dataclass
class Part:
    """A node whose sample is still to be cut: its way from the root is (feature, last left bin, side, class) a level."""

    held: int
    tree: int
    root: int
    rows: float
    way: tuple = ()
    plain: bool = False

    def drawn(self, keys: np.ndarray, fold: np.ndarray, bins: np.ndarray, seed: int) -> np.ndarray:
        """How often the node's sample has each row."""
        here = fold != self.held
        for feature, last, side, _ in self.way:
            here &= (bins[:, feature] > last) == side
        drawn = np.zeros(len(keys), np.int64)
        drawn[here] = 1 if self.plain else times_drawn(keys[here], self.tree, seed)
        return drawn

    def whole(self, nodes: np.ndarray) -> list[int]:
        """``nodes`` with the way to them; class -1 stands where other parts go on."""
        before = np.tile(np.array([-1, 0, 0, -1], np.int32), (2 * len(self.way) + 1, 1))
        at = 0
        for i, (feature, last, side, label) in enumerate(self.way):
            before[at] = feature, last, 2 * i + 1, label
            at = 2 * i + 1 + side
        nodes = nodes.copy()
        nodes[nodes[:, 0] >= 0, 2] += 2 * len(self.way)
        before[at] = nodes[0]
        return np.concatenate([before, nodes[1:]]).ravel()


def matrix(column, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), width)


def numbers(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [batch.column(name).to_numpy().astype(np.int64) for name in names]


def cut_large(rows: DataFrame, parts: list[Part], width: int, classes: int, seed: int) -> tuple[list[Part], list[tuple]]:
    """The two sides of each part that a cut makes purer, and the trees' rows for the others."""
    tried = tried_features(np.array([p.root for p in parts], np.uint64), width, parts[0].plain)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*tried.shape, BINS * classes), np.int64)
        for batch in batches:
            (keys, fold, label), bins = numbers(batch, "key", "fold", "label"), matrix(batch.column("bins"), width)
            for i, part in enumerate(parts):
                drawn = part.drawn(keys, fold, bins, seed)
                own = np.flatnonzero(drawn)
                for j, feature in enumerate(tried[i]):
                    sums[i, j] += np.bincount(bins[own, feature] * classes + label[own], drawn[own], BINS * classes).astype(np.int64)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], names=["cell", "n"])

    sums = np.zeros((*tried.shape, BINS, classes))
    found = rows.mapInArrow(add_up, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    sums.reshape(-1)[found["cell"].to_numpy(np.int64)] = found["n"]
    totals = sums[:, 0].sum(axis=1)

    def columns() -> Iterator[tuple]:
        for j in range(tried.shape[1]):
            node, bins, label = np.nonzero(sums[:, j])
            yield node, bins, label, sums[node, j, bins, label]

    split, feature, cut = best_cuts(columns(), tried, totals)
    sides, done = [], []
    for i, part in enumerate(parts):
        label = int(totals[i].argmax())
        if not split[i]:
            done.append((part.held, part.tree, part.whole(np.array([[-1, 0, 0, label]], np.int32)).tolist()))
            continue
        counts = sums[i, list(tried[i]).index(feature[i])].sum(axis=1)
        for side, n in enumerate((counts[: cut[i] + 1].sum(), counts[cut[i] + 1 :].sum())):
            way = (*part.way, (int(feature[i]), int(cut[i]), side, label))
            sides.append(Part(part.held, part.tree, int(mixed(part.root, side)[0]), n, way, part.plain))
    return sides, done


def grow_trees(rows: DataFrame, width: int, classes: int, num_trees: int, depth: int, seed: int,
               held: Sequence[int] = (NO_FOLD,), part_rows: int | None = None, plain: bool = False) -> DataFrame:
    """The stored tree table of a forest for each fold in ``held``, grown without that fold's rows.

    ``rows`` has key, fold, label and bins; it is read once for each level of large nodes.
    """
    most = part_rows or min(PLAIN_PART_ROWS if plain else PART_ROWS, PART_BYTES // max(width, 1))
    n = rows.count()
    large = [Part(f, t, int(mixed(seed, t)[0]), n, plain=plain) for f in held for t in range(num_trees)]
    small: list[Part] = []
    done: list[tuple] = []
    while large:
        small += [p for p in large if p.rows <= most or len(p.way) >= depth or not width]
        large = [p for p in large if p.rows > most and len(p.way) < depth and width]
        sides = []
        for i in range(0, len(large), NODES_AT_ONCE):
            new, ended = cut_large(rows, large[i : i + NODES_AT_ONCE], width, classes, seed)
            sides, done = sides + new, done + ended
        large = sides

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (keys, fold, label), bins = numbers(batch, "key", "fold", "label"), matrix(batch.column("bins"), width)
            for i, part in enumerate(small):
                drawn = part.drawn(keys, fold, bins, seed)
                own = np.flatnonzero(drawn)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), i)), pa.array(label[own]), pa.array(drawn[own]), batch.column("bins").take(pa.array(own))],
                    names=["part", "label", "drawn", "bins"])

    def finish(sample: pa.Table) -> pa.Table:
        part = small[sample.column("part")[0].as_py()]
        label, drawn = numbers(sample, "label", "drawn")
        nodes = grow(matrix(sample.column("bins"), width), label, drawn, classes, depth - len(part.way), part.root, plain)
        whole = pa.array([part.whole(nodes)], pa.list_(pa.int32()))
        return pa.table({"held": pa.array([part.held], pa.int32()), "tree": pa.array([part.tree], pa.int32()), "nodes": whole})

    trees = rows.mapInArrow(deal, "part long, label long, drawn long, bins binary").groupBy("part").applyInArrow(finish, TREE_SCHEMA)
    return stored(trees.unionByName(rows.sparkSession.createDataFrame(done, TREE_SCHEMA)) if done else trees, "trees")


# Predicting ------------------------------------------------------------------------------

def classes_at(nodes: np.ndarray, bins: np.ndarray, depths: Sequence[int]) -> np.ndarray:
    """Class (depth, row) by the tree cut at each depth; -1 for rows that belong to other parts."""
    at, going, level = np.zeros(len(bins), np.int64), np.arange(len(bins)), 0
    out = np.full((len(depths), len(bins)), -1)
    while len(going):
        for i in (i for i, depth in enumerate(depths) if depth == level):
            out[i] = nodes[at, 3]
        going = going[nodes[at[going], 0] >= 0]
        feature, last, left, _ = nodes[at[going]].T
        at[going] = left + (bins[going, feature] > last)
        level += 1
    for i in (i for i, depth in enumerate(depths) if depth >= level):
        out[i] = nodes[at, 3]
    out[:, nodes[at, 3] < 0] = -1
    return out


def most_voted(rows: DataFrame, trees: DataFrame, width: int, classes: int, sizes: Sequence[tuple[int, int]]) -> DataFrame:
    """(fold, bins, size, label) for each different row and each of ``sizes`` (trees, depth), by its number.

    A row is judged by the trees that were grown without its fold.  Ties go to the smaller class.
    """
    different = stored(rows.select("fold", "bins").distinct().withColumn("row", F.monotonically_increasing_id()), "feature-rows")
    slices = max(1, -(-different.count() // SLICE_ROWS))
    blocks = max(4, -(-(trees.agg(F.sum(F.size("nodes"))).first()[0] or 0) // (4 * BLOCK_NODES)))
    depths = sorted({depth for _, depth in sizes})

    def vote(key: tuple, part: pa.Table, block: pa.Table) -> pa.Table:
        votes = np.zeros((len(part), len(sizes), classes), np.int32)
        if len(part) and len(block):
            bins, at = matrix(part.column("bins"), width), np.arange(len(part))
            for tree, nodes in zip(block.column("tree").to_pylist(), block.column("nodes")):
                found = classes_at(nodes.values.to_numpy().reshape(-1, 4), bins, depths)
                own = at[found[0] >= 0]
                for i, (num_trees, depth) in enumerate(sizes):
                    if tree < num_trees:
                        votes[own, i, found[depths.index(depth), own]] += 1
        row, size, label = np.nonzero(votes)
        ids = part.column("row").to_numpy()[row]
        return pa.table({"row": ids, "size": size.astype(np.int64), "label": label.astype(np.int64), "votes": votes[row, size, label].astype(np.int64)})

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(int(n) - 1)))
    left = different.withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(slices)).cast("int")).withColumn("block", every(blocks))
    right = trees.withColumn("block", F.pmod(F.xxhash64("tree", "nodes"), F.lit(int(blocks))).cast("int")).withColumn("slice", every(slices))
    right = right.withColumnRenamed("held", "fold")
    keys = ["fold", "slice", "block"]
    votes = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(vote, "row long, size long, label long, votes long")
    sums = votes.groupBy("row", "size", "label").agg(F.sum("votes").alias("votes"))
    best = sums.groupBy("row", "size").agg(F.max(F.struct("votes", (-F.col("label")).alias("_label"))).alias("_best"))
    return different.join(best, "row").select("fold", "bins", "size", (-F.col("_best._label")).cast("double").alias("label"))


def feature_edges(rows: DataFrame, features: str = "features") -> list[list[float]]:
    """Per feature, the values at which trees may cut: 0 and evenly spaced quantiles of the other values.

    Features lie between -1 and 1, so quantiles of thousandths are exact enough and need few counts.
    """
    width = rows.select(F.size(vector_to_array(features))).first()
    values = rows.select(F.posexplode(vector_to_array(features)).alias("feature", "value")).where("value != 0")
    values = values.withColumn("value", F.round("value", 3))
    shares = [i / (BINS - 1) for i in range(1, BINS - 1)]
    found = dict(values.groupBy("feature").agg(F.percentile("value", F.array(*[F.lit(s) for s in shares]))).collect())
    return [sorted({0.0, *found.get(i, ())}) for i in range(width[0] if width else 0)]


def binned(edges: list[list[float]], features: str = "features"):
    """The features as one byte each: how many edges lie below the value."""

    @F.pandas_udf("binary")
    def bins_of(x: pd.Series) -> pd.Series:
        values = np.stack(x) if len(x) else np.zeros((0, len(edges)))
        found = np.zeros(values.shape, np.uint8)
        for i, edge in enumerate(edges):
            found[:, i] = np.searchsorted(edge, values[:, i])
        return pd.Series([row.tobytes() for row in found], dtype=object)

    return bins_of(vector_to_array(features))


class ForestModel(Model, MLWritable, MLReadable):
    """Adds ``prediction``, the class with the most votes, to rows with ``features``."""

    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "largest depth of a tree", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the samples and tried features", TypeConverters.toInt)

    def __init__(self, trees: DataFrame | None = None, edges: list[list[float]] | None = None, classes: int = 0):
        super().__init__()
        self.trees, self.edges, self.classes = trees, edges, classes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows = dataset.withColumn("_bins", binned(self.edges))
        size = (self.getOrDefault("numTrees"), self.getOrDefault("maxDepth"))
        asked = rows.select(F.lit(NO_FOLD).alias("fold"), F.col("_bins").alias("bins"))
        found = most_voted(asked, self.trees, len(self.edges), self.classes, [size])
        return rows.join(found.select(F.col("bins").alias("_bins"), F.col("label").alias("prediction")), "_bins", "left").drop("_bins")

    def write(self) -> MLWriter:
        return ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return ForestReader()


class ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        more = {"edges": self.model.edges, "classes": self.model.classes}
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, more)
        self.model.trees.write.parquet(f"{path}/trees")


class ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        saved = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        trees = self.sparkSession.read.schema(TREE_SCHEMA).parquet(f"{path}/trees")
        model = ForestModel(trees, saved["edges"], saved["classes"])
        model._resetUid(saved["uid"])
        DefaultParamsReader.getAndSetParams(model, saved)
        return model


@dataclass
class Forest:
    """Gini trees on bootstrap samples of rows with ``key``, ``label`` (0 to classes - 1) and ``features``.

    With ``plain`` and one tree, this is a decision tree.
    """

    classes: int
    num_trees: int = 100
    max_depth: int = 30
    seed: int = 11
    key: str = "snapshot_id"
    plain: bool = False

    def rows(self, train: DataFrame, edges: list[list[float]], fold=None) -> DataFrame:
        fold = F.lit(0) if fold is None else fold
        rows = train.select(F.col(self.key).alias("key"), fold.cast("int").alias("fold"), F.col("label").cast("int").alias("label"), binned(edges).alias("bins"))
        return stored(rows, "forest-rows")

    def fit(self, train: DataFrame) -> ForestModel:
        edges = feature_edges(train)
        trees = grow_trees(self.rows(train, edges), len(edges), self.classes, self.num_trees, self.max_depth, self.seed,
                           plain=self.plain)
        return ForestModel(trees, edges, self.classes)._set(numTrees=self.num_trees, maxDepth=self.max_depth, seed=self.seed)


def fold_accuracies(folded: DataFrame, classes: int, sizes: Sequence[tuple[int, int]], folds: int, seed: int = 11,
                    key: str = "snapshot_id") -> np.ndarray:
    """Accuracy (size, fold) on each fold of the forests of ``sizes`` (trees, depth) fitted on the other folds.

    Every smaller forest is part of the largest, so that is the only one grown for a fold.
    """
    edges = feature_edges(folded)
    rows = Forest(classes, seed=seed, key=key).rows(folded, edges, F.col("fold"))
    trees = grow_trees(rows, len(edges), classes, max(t for t, _ in sizes), max(d for _, d in sizes), seed, range(folds))
    found = most_voted(rows, trees, len(edges), classes, sizes)
    counts = rows.groupBy("fold", "bins", F.col("label").alias("true")).agg(F.count(F.lit(1)).alias("n"))
    right = F.sum(F.when(F.col("label") == F.col("true"), F.col("n")).otherwise(0)) / F.sum("n")
    result = np.zeros((len(sizes), folds))
    for size, fold, share in counts.join(found, ["fold", "bins"]).groupBy("size", "fold").agg(right).collect():
        result[size, fold] = share
    return result
