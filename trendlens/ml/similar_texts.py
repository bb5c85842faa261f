"""The texts most like each text, found without comparing every pair.

Some texts, twice the square root of their number, serve as pivots, and every text
joins the groups of the pivots it is most like.  Similar texts share most of their
pivots, so they meet in at least one group.  A group that is too large is split by the
second pivot that its texts share, and what is still too large then is dealt into
blocks.  All this is done with two sets of pivots, so that what one set parts the other can
bring together.  A task thus compares a bounded number of texts whatever the size of the corpus,
and each similarity that is found is exact.

Texts with equal weights are compared once and listed from the smallest ids up, so many
copies of a text cost no more than one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendlens.operators.joins import bounded_broadcast
from trendlens.session import stored

NEAREST_PIVOTS = 8
PIVOT_SETS = 2
MAX_GROUP = 2000
SCORES_AT_ONCE = 20_000_000


def _dense(rows: pa.RecordBatch | pa.Table, n_terms: int) -> np.ndarray:
    """One line of weights per row."""
    def flat(name):
        lists = rows.column(name)
        return lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists

    terms, weights = flat("terms"), flat("weights")
    out = np.zeros((rows.num_rows, n_terms), dtype=np.float64)
    line = np.repeat(np.arange(rows.num_rows), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
    out[line, terms.flatten().to_numpy()] = weights.flatten().to_numpy()
    return out


def _with_pivots(vectors: DataFrame, n: int, n_terms: int, seed: int) -> tuple[DataFrame, int]:
    """``vectors`` with the numbers of their nearest pivots (``near``, ascending), and how many pivots there are."""
    chosen = vectors.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(math.ceil(2 * math.sqrt(n))).select("terms", "weights")
    pivots = _dense(chosen.toArrow(), n_terms).astype(np.float32)
    kept = min(NEAREST_PIVOTS, len(pivots))
    step = max(1, SCORES_AT_ONCE // len(pivots))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                likeness = _dense(batch, n_terms).astype(np.float32) @ pivots.T
                near = np.sort(np.argpartition(-likeness, kept - 1, axis=1)[:, :kept], axis=1)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(near.ravel(), pa.int64()), kept)
                yield pa.RecordBatch.from_arrays([*batch.columns, lists.cast(pa.list_(pa.int64()))],
                                                 names=[*batch.schema.names, "near"])

    schema = "id long, terms array<int>, weights array<double>, near array<long>"
    return stored(vectors.select("id", "terms", "weights").mapInArrow(work, schema), "nearest-pivots"), len(pivots)


def _grouped(rows: DataFrame, sizes: np.ndarray, max_group: int, schema: str) -> DataFrame:
    """``rows`` once for each group they belong to, named by ``cell``: a pivot, or two whose groups are too large."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = batch.column("near").flatten().to_numpy().reshape(batch.num_rows, -1)
            i, j = np.triu_indices(near.shape[1])
            first, second = near[:, i], near[:, j]
            large = sizes > max_group
            line, pair = np.nonzero(np.where(i == j, ~large[first], large[first] & large[second]))
            cell = first[line, pair] * len(sizes) + second[line, pair]
            own = batch.select([c for c in batch.schema.names if c != "near"]).take(pa.array(line))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(cell)], names=[*own.schema.names, "cell"])

    return rows.mapInArrow(work, schema)


def _nearest_in_group(top: int, n_terms: int):
    def work(group: pa.Table) -> pa.Table:
        ids, weights = group.column("id").to_numpy(), _dense(group, n_terms)
        order = np.argsort(ids)
        ids, weights = ids[order], weights[order]
        likeness = weights @ weights.T
        np.fill_diagonal(likeness, 0.0)
        kept = min(top, len(ids))
        best = np.argpartition(-likeness, kept - 1, axis=1)[:, :kept]
        found = np.take_along_axis(likeness, best, axis=1).ravel()
        some = found > 0
        return pa.table({"id": np.repeat(ids, kept)[some], "other": ids[best.ravel()][some], "similarity": found[some]})

    return work


def _meetings(vectors: DataFrame, n: int, n_terms: int, top: int, max_group: int, seed: int) -> DataFrame:
    """(id, other, similarity) of the vectors most alike within each group of one set of pivots."""
    near, n_pivots = _with_pivots(vectors, n, n_terms, seed)
    sizes = np.zeros(n_pivots, dtype=np.int64)
    for r in near.select(F.explode("near").alias("pivot")).groupBy("pivot").count().collect():
        sizes[r.pivot] = r["count"]
    cells = _grouped(near.select("id", "near"), sizes, max_group, "id long, cell long")
    crowded = stored(cells.groupBy("cell").count().where(F.col("count") > max_group), "crowded-groups")
    members = _grouped(near, sizes, max_group, "id long, terms array<int>, weights array<double>, cell long")
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / max_group)
    members = members.join(bounded_broadcast(crowded), "cell", "left")
    members = members.withColumn("block", F.pmod(F.xxhash64("id", "cell"), blocks)).drop("count")
    return members.groupBy("cell", "block").applyInArrow(
        _nearest_in_group(top, n_terms), "id long, other long, similarity double")


def _links(vectors: DataFrame, n_terms: int, top: int, max_group: int) -> DataFrame:
    """(id, other, similarity): up to ``top`` other vectors most like each vector."""
    n = vectors.count()
    if n < 2:
        return vectors.sparkSession.createDataFrame([], "id long, other long, similarity double")
    pairs = [_meetings(vectors, n, n_terms, top, max_group, seed) for seed in range(PIVOT_SETS)]
    # Two texts can meet in several groups.
    pairs = reduce(DataFrame.unionAll, pairs).groupBy("id", "other").agg(F.round(F.max("similarity"), 12).alias("similarity"))
    by_likeness = Window.partitionBy("id").orderBy(F.desc("similarity"), "other")
    return pairs.withColumn("_rank", F.row_number().over(by_likeness)).where(F.col("_rank") <= top).drop("_rank")


def similar_texts(features: DataFrame, n_terms: int, key: str, top: int = 5, max_group: int = MAX_GROUP) -> DataFrame:
    """Up to ``top`` other texts most like each text: ``key``, rank, similar_id, similarity.

    ``features`` holds a unique whole-number ``key`` and ``features``, a sparse vector of unit
    length over ``n_terms`` terms.  The similarity is the product of two such vectors.  Texts
    that share no term are never listed, so a text without terms has no rows.  Ties go to the
    smaller id.  Now and then a text is listed in place of one slightly more alike.
    """
    parts = features.select(F.col(key).cast("long").alias("id"), F.unwrap_udt("features").alias("v"))
    texts = parts.select("id", F.col("v.indices").alias("terms"), F.col("v.values").alias("weights"))
    texts = texts.where(F.size("terms") > 0)
    texts = stored(texts.withColumn("same", F.md5(F.to_json(F.struct("terms", "weights")))), "text-vectors")
    classes = texts.groupBy("same").agg(F.min(F.struct("id", "terms", "weights")).alias("first")).select("same", "first.*")
    classes = stored(classes, "distinct-vectors")
    # The smallest ids of each class are all that can be listed: one more than wanted, as a text leaves itself out.
    smallest = texts.select("same", "id").withColumn("_n", F.row_number().over(Window.partitionBy("same").orderBy("id")))
    listed = smallest.where(F.col("_n") <= top + 1).join(classes.select("same", F.col("id").alias("other")), "same")
    links = _links(classes, n_terms, top, max_group)
    own = classes.select("id", F.col("id").alias("other"), F.lit(1.0).alias("similarity"))
    found = links.unionByName(own).join(listed.select("other", F.col("id").alias("similar_id")), "other")
    # A class has at most top + 1 classes with top + 1 ids each.
    best = F.sort_array(F.collect_list(F.struct((-F.col("similarity")).alias("unlike"), "similar_id")))
    best = found.groupBy("id").agg(F.slice(best, 1, top + 1).alias("best"))
    best = best.join(classes.select("id", "same"), "id").drop("id")
    others = F.slice(F.filter("best", lambda x: x["similar_id"] != F.col("id")), 1, top)
    out = texts.select("id", "same").join(best, "same").select("id", F.posexplode(others).alias("at", "x"))
    return out.select(F.col("id").alias(key), (F.col("at") + 1).cast("long").alias("rank"), "x.similar_id",
                      (-F.col("x.unlike")).alias("similarity"))
