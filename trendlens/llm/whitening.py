"""Whitening vectors: uncorrelated components of unit variance, from exact sums.

Vectors are put on a grid of whole numbers.  Each task turns a block of them into bit
planes: one bit of one dimension for 64 vectors makes a word.  Counting the bits that
two planes share and weighing the counts by the planes' values gives the cross-products
of the dimensions exactly, so the covariance does not depend on how rows were dealt.
It is centred in whole numbers too, before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.session import new_folder

GRID, SHIFT = 64, 1_000_000
# Larger entries have no exact place on the grid within 64 bits.
LARGEST_ENTRY = float(1 << 40)
COMPONENTS = 16
BLOCK_ROWS = 4096


def on_grid(vectors: DataFrame) -> DataFrame:
    """Rows with ``grid``, the entries of ``embedding`` as whole numbers.

    Rows whose vector is null or empty, or holds a null, non-finite or too large entry, are left out.
    """
    entries = F.col("embedding").cast("array<double>")
    good = F.forall(entries, lambda c: F.coalesce(F.abs(c) < LARGEST_ENTRY, F.lit(False))) & (F.size(entries) > 0)
    rows = vectors.where(F.coalesce(good, F.lit(False)))
    return rows.select("vec_id", F.transform(entries, lambda c: F.floor(c * GRID) + SHIFT).alias("grid"))


def grid_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows of one vector length each, at most ``BLOCK_ROWS``, with their grid points."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(at, BLOCK_ROWS)
            lists = rows.column("grid")
            widths = np.diff(lists.offsets.to_numpy())
            for width in np.unique(widths):
                own = rows.filter(pa.array(widths == width)) if (widths != width).any() else rows
                yield own, own.column("grid").flatten().to_numpy().reshape(-1, width)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Planes of non-negative whole numbers (rows, dimensions), shape (dimensions, bits, words)."""
    bits = max(1, int(values.max()).bit_length())
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.int64)
    padded[: len(values)] = values
    planes = [np.packbits((padded >> bit & 1).astype(np.uint8), axis=0).T for bit in range(bits)]
    return np.ascontiguousarray(np.stack(planes, axis=1)).view(np.uint64)


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of every product of two dimensions, as Python integers."""
    planes = bit_planes(values)
    width, bits, _ = planes.shape
    weights = np.array([[1 << (a + b) for b in range(bits)] for a in range(bits)], object)
    out = np.zeros((width, width), object)
    for i in range(width):
        shared = np.empty((width - i, bits, bits), np.int64)
        for bit in range(bits):
            shared[:, bit] = np.bitwise_count(planes[i, bit] & planes[i:]).sum(axis=2, dtype=np.int64)
        if 2 * bits + len(values).bit_length() < 63:
            out[i, i:] = (shared * weights.astype(np.int64)).sum(axis=(1, 2))
        else:
            out[i, i:] = (shared * weights).sum(axis=(1, 2))
        out[i:, i] = out[i, i:]
    return out


def scatter(points: DataFrame) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Number of rows, sums and sums of products of ``grid``, exact, by vector length.

    A task shifts each block to its own least values, so planes are few, and shifts
    the sums back.  The driver receives one number per pair of dimensions.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for _, grid in grid_blocks(batches):
            n, low = len(grid), grid.min(axis=0)
            shifted = grid - low
            low, sums = low.astype(object), np.array([int(s) for s in shifted.sum(axis=0)], object)
            table = np.zeros((len(low) + 1, len(low) + 1), object)
            table[0, 0], table[0, 1:] = n, sums + n * low
            crossed = np.outer(sums, low)
            table[1:, 1:] = cross_products(shifted) + crossed + crossed.T + n * np.outer(low, low)
            total[len(low)] = total.get(len(low), 0) + table
        for width, table in total.items():
            i, j = np.triu_indices(width + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), width)), pa.array(i), pa.array(j), pa.array([str(v) for v in table[i, j]])],
                names=["width", "i", "j", "total"],
            )

    parts = points.select("grid").mapInArrow(work, "width long, i long, j long, total string")
    found: dict[int, np.ndarray] = {}
    for r in parts.groupBy("width", "i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        table = found.setdefault(r.width, np.zeros((r.width + 1, r.width + 1), object))
        table[r.i, r.j] = table[r.j, r.i] = int(r.total)
    return {width: (t[0, 0], t[0, 1:], t[1:, 1:]) for width, t in found.items()}


@dataclass
class Whitening:
    """The components of vectors of one length, fitted on ``n`` distinct grid points."""

    n: int
    sums: np.ndarray  # exact sums of the grid points
    directions: np.ndarray  # one unit eigenvector a column, by falling variance
    variances: np.ndarray
    explained: np.ndarray  # share of the whole variance

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """n times each grid point less the sums: n times its distance from the mean, exact."""
        low = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s - self.n * int(m) for s, m in zip(self.sums, low)], object)
        near = grid - low
        if self.n * (int(np.abs(near).max(initial=0)) + 1) < 1 << 62:
            return near * self.n - rest.astype(np.int64)
        return near.astype(object) * self.n - rest

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return (centred.astype(np.float64) / self.n) @ self.directions / np.sqrt(self.variances)


def squared_lengths(centred: np.ndarray) -> list[int]:
    """Exact squared length of every row."""
    if len(centred) and int(np.abs(centred).max()) ** 2 * centred.shape[1] >= 1 << 63:
        centred = centred.astype(object)
    return (centred * centred).sum(axis=1).tolist()


def components(n: int, sums: np.ndarray, products: np.ndarray, most: int) -> Whitening:
    """Up to ``most`` principal directions; those without variance have no whitened value and are left out."""
    covariance = (n * products - np.outer(sums, sums)).astype(np.float64) / (float(n) * n)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1], directions[:, ::-1]
    whole = float(np.trace(covariance))
    some = variances > whole * len(sums) * np.finfo(float).eps
    variances, directions = variances[some][:most], directions[:, some][:, :most]
    return Whitening(n, sums, directions, variances, variances / whole if whole else variances)


def identity_errors(points: DataFrame, models: dict[int, Whitening]) -> dict[int, float]:
    """How far the covariance of the whitened points is from the identity, by vector length."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for _, grid in grid_blocks(batches):
            model = models[grid.shape[1]]
            values = model.whitened(model.centred(grid))
            total[grid.shape[1]] = total.get(grid.shape[1], 0) + values.T @ values
        for width, table in total.items():
            i, j = np.indices(table.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), width)), pa.array(i), pa.array(j), pa.array(table.ravel())],
                names=["width", "i", "j", "total"],
            )

    parts = points.select("grid").mapInArrow(work, "width long, i long, j long, total double")
    errors = dict.fromkeys(models, 0.0)
    for r in parts.groupBy("width", "i", "j").agg(F.sum("total").alias("total")).collect():
        errors[r.width] = max(errors[r.width], abs(r.total / models[r.width].n - (r.i == r.j)))
    return errors


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Whitened components of every row of ``vectors`` (vec_id, embedding).

    Returns one row per vector and component: vec_id, component (from 1), n (distinct grid
    points fitted on), deviation (squared distance of n times the point from the sums),
    whitened, explained (the component's share of the variance) and identity_error.
    Repeated vectors count once in the fit and all get rows.  Vectors of different lengths
    are fitted apart.  Rows without a usable vector are left out, as are
    directions without variance, so a single distinct vector gives no rows.
    """
    rows = on_grid(vectors)
    path = new_folder(vectors.sparkSession, "whitening-points")
    rows.select("grid").distinct().write.parquet(path)
    points = vectors.sparkSession.read.parquet(path)
    models = {width: components(*sums, most) for width, sums in scatter(points).items()}
    errors = identity_errors(points, models)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, grid in grid_blocks(batches):
            model = models[grid.shape[1]]
            n, k = len(grid), len(model.variances)
            centred = model.centred(grid)
            each = pa.array(np.repeat(np.arange(n), k))
            yield pa.RecordBatch.from_arrays(
                [
                    own.column("vec_id").take(each),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), n)),
                    pa.array(np.full(n * k, model.n)),
                    pa.array([str(v) for v in squared_lengths(centred)]).take(each),
                    pa.array(model.whitened(centred).ravel()),
                    pa.array(np.tile(model.explained, n)),
                    pa.array(np.full(n * k, errors[grid.shape[1]])),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    schema = "vec_id long, component int, n long, deviation string, whitened double, explained double, identity_error double"
    made = rows.select(F.col("vec_id").cast("long"), "grid").mapInArrow(work, schema)
    return made.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 16 whitened components of all embeddings; a deviation beyond 64 bits is null."""
    made = whiten(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    return made.withColumn("deviation", F.col("deviation").try_cast("long"))
