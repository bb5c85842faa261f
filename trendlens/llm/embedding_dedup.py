"""Near-duplicate vectors by cross-polytope hashing.

Random sign flips and fast Hadamard transforms rotate each vector; the axis it
then lies closest to is its hash.  Vectors with equal labels that share a bucket
are compared exactly.  Every vector also enters the bucket it missed most narrowly,
so close pairs meet in at least one table almost surely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.common import cut_lineage
from trendlens.llm.components import connected_components
from trendlens.session import stored

BLOCK_ROWS = 1500
PAIRS_AT_ONCE = 50_000


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row (the length is a power of two)."""
    n, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        half *= 2
    return rows


def table_count(hashes: int) -> int:
    """Tables that make up for the narrower buckets of more axes.

    Pairs of 64 dimensions at a cosine of 0.98 then meet in 998 cases of 1000 or more, with up to 6 axes.
    """
    return min(16, 2 * hashes + 2)


def axis_count(rows: int, width: int) -> int:
    """Axes per bucket that leave about one vector in a hundred with a stranger in its bucket."""
    return max(1, math.ceil(math.log(100 * max(rows, 1)) / math.log(2 * max(width, 2))))


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1 in double precision; scaling first keeps squares within range."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def bucket_codes(vectors: np.ndarray, hashes: int, tables: int) -> np.ndarray:
    """Two bucket codes of every vector in each table, shape (rows, tables, 2).

    A code joins ``hashes`` nearest axes.  The second code takes the runner-up
    axis where it came closest to winning.
    """
    n, width = vectors.shape
    size = 1 << max(1, (width - 1).bit_length())
    padded = np.zeros((n, size))
    padded[:, :width] = vectors
    rng = np.random.default_rng(size)
    codes = np.zeros((n, tables, 2), np.int64)
    rows = np.arange(n)
    for table in range(tables):
        nearest, runner_up, gaps = [], [], []
        for _ in range(hashes):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice((-1.0, 1.0), size)) / math.sqrt(size)
            reach = np.abs(turned)
            first = reach.argmax(axis=1)
            top = reach[rows, first]
            reach[rows, first] = -1
            second = reach.argmax(axis=1)
            gaps.append(top - reach[rows, second])
            nearest.append(2 * first + (turned[rows, first] < 0))
            runner_up.append(2 * second + (turned[rows, second] < 0))
        closest = np.argmin(gaps, axis=0)
        for i in range(hashes):
            codes[:, table, 0] = codes[:, table, 0] * 2 * size + nearest[i]
            codes[:, table, 1] = codes[:, table, 1] * 2 * size + np.where(closest == i, runner_up[i], nearest[i])
    return codes


def with_buckets(classes: DataFrame, hashes: int) -> DataFrame:
    """Add ``buckets``, the keys of all buckets of each row's ``embedding``.

    Vectors of different lengths or labels get different keys.
    """
    tables = table_count(hashes)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lists = rows.column("embedding")
            values, at = lists.values.to_numpy(), lists.offsets.to_numpy()
            widths = np.diff(at)
            keys = np.zeros((rows.num_rows, tables, 2), np.uint64)
            for width in np.unique(widths):
                own = np.flatnonzero(widths == width)
                vectors = unit_vectors(values[at[own][:, None] + np.arange(width)])
                keys[own] = bucket_codes(vectors, hashes, tables).astype(np.uint64)
            label = rows.column("label").cast(pa.int64()).to_numpy().astype(np.uint64)
            for part in (label, widths.astype(np.uint64)):
                keys = (keys ^ part[:, None, None]) * np.uint64(0x9E3779B97F4A7C15)
                keys ^= keys >> np.uint64(29)
            # The low bits name the table, so equal keys belong to the same one.
            keys = (keys >> np.uint64(5) << np.uint64(4)) | np.arange(tables, dtype=np.uint64)[None, :, None]
            flat = pa.array(keys.view(np.int64).ravel())
            ends = pa.array(np.arange(rows.num_rows + 1, dtype=np.int32) * 2 * tables)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.ListArray.from_arrays(ends, flat)], names=[*rows.schema.names, "buckets"]
            )

    kind = classes.schema.simpleString()[len("struct<") : -1]
    return classes.mapInArrow(work, f"{kind},buckets:array<bigint>")


def linked_pairs(
    vectors: np.ndarray, labels: np.ndarray, sides: np.ndarray, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a < b) of rows with equal labels and a cosine of ``least`` or more.

    With two sides, only pairs across them.
    """
    close = vectors @ vectors.T >= least
    close &= labels[:, None] == labels[None, :]
    if sides.min() != sides.max():
        close &= sides[:, None] != sides[None, :]
    return np.nonzero(np.triu(close, 1))


def first_shared(buckets: np.ndarray, a: np.ndarray, b: np.ndarray, key: int) -> np.ndarray:
    """True for pairs that share no bucket with a smaller key than ``key``."""
    out = np.ones(len(a), bool)
    for at in range(0, len(a), PAIRS_AT_ONCE):
        part = slice(at, at + PAIRS_AT_ONCE)
        left, right = buckets[a[part]], buckets[b[part]]
        for i in range(2):
            for j in range(2):
                out[part] &= ~((left[:, :, i] == right[:, :, j]) & (left[:, :, i] < key)).any(axis=1)
    return out


def group_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position that each of ``size`` positions reaches over the links."""
    root = np.arange(size)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def compare_buckets(least: float):
    """Compare the rows of each bucket block, which arrive one after another."""

    def compare(block: pa.Table) -> pa.RecordBatch | None:
        block = block.combine_chunks()
        n = block.num_rows
        column = {name: block.column(name).chunk(0) for name in block.column_names}
        widths = np.diff(column["embedding"].offsets.to_numpy())
        if widths.min() != widths.max():
            widest = widths == widths.max()
            parts = [compare(block.filter(pa.array(rows))) for rows in (widest, ~widest) if rows.sum() > 1]
            parts = [p for p in parts if p is not None]
            return pa.Table.from_batches(parts).combine_chunks().to_batches()[0] if parts else None
        vectors = unit_vectors(column["embedding"].flatten().to_numpy().reshape(n, -1))
        buckets = column["buckets"].flatten().to_numpy().reshape(n, -1, 2)
        ids, copies = column["id"].to_numpy(), column["copies"].to_numpy()
        a, b = linked_pairs(vectors, column["label"].to_numpy(), column["side"].to_numpy(), least)
        if not len(a):
            return None
        root = group_roots(n, a, b)
        new = first_shared(buckets, a, b, int(column["bucket"][0].as_py()))
        links = np.bincount(a[new], copies[b[new]], n) + np.bincount(b[new], copies[a[new]], n)
        some = np.flatnonzero((links > 0) | (root != np.arange(n)))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(ids[root[some]])],
            names=["id", "links", "reaches"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([kept, rows]) if kept is not None else rows
            key = np.stack([rows.column(c).to_numpy() for c in ("bucket", "low", "high")], axis=1)
            ends = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
            starts = np.concatenate([[0], ends])
            for start, end in zip(starts[:-1], ends):
                if end - start > 1 and (out := compare(rows.slice(start, end - start))) is not None:
                    yield out
            kept = rows.slice(int(starts[-1]))
        if kept is not None and kept.num_rows > 1 and (out := compare(kept)) is not None:
            yield out

    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, hashes: int | None = None) -> DataFrame:
    """Links between the rows of ``vectors`` (vec_id, embedding, label) with equal labels.

    Returns vec_id, n_links (rows linked directly), component_id (smallest vec_id
    reachable) and kept (the row names its component).  Equal vectors form one
    class before any comparison.  A full bucket is split into blocks that are
    compared pair by pair, and each block reports counts and roots, not pairs.
    Rows with a null label, or whose vector is null, empty, zero or holds a null
    or non-finite component, link with nothing.

    ``hashes`` axes make a bucket; by default their number grows with the logarithm
    of the number of rows, so few vectors share a bucket with a stranger, and only
    vectors that share one are sent to be compared.
    """
    rows = vectors.select("vec_id", "embedding", F.col("label").cast("long").alias("label"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(~bad & some & F.col("label").isNotNull(), F.lit(False))
    good = rows.where(usable)
    classes = good.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    if hashes is None:
        hashes = axis_count(*good.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first())
    classes = stored(with_buckets(classes.select("id", "label", "copies", "embedding"), hashes), "vector-buckets")

    entered = classes.select("id", F.explode(F.array_distinct("buckets")).alias("bucket"))
    full = entered.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    side = F.pmod(F.xxhash64("id"), blocks)
    entered = entered.join(full, "bucket").select("id", "bucket", side.alias("side"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    entered = entered.select("id", "bucket", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    met = (
        entered.join(classes, "id")
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high", "id")
        .mapInArrow(compare_buckets(least), "id long, links long, reaches long")
    )
    met = cut_lineage(met)
    links = met.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(met.select(F.col("id").alias("a"), F.col("reaches").alias("b")))
    found = (
        classes.select("id", "label", "embedding", "copies")
        .join(links, "id", "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select(
            "label", "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = good.join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
