"""Exact positions, samples and splits that do not funnel rows into one task.

A global ``row_number()`` sends every row to a single task, and a per-class one
sends a whole class to one task.  Instead, rows are cut into key-range buckets,
each bucket is counted, the small table of bucket counts gives every bucket its
starting offset, and rows are numbered only inside their bucket.  Bucket sizes
are bounded by ``rows_per_bucket``; the bucket table has one row per bucket.

Random choices come from a seeded MD5 of the row's key, which is the same on
every run and under any partitioning, and which DuckDB computes identically.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendlens.operators.joins import bounded_broadcast

HASH_BITS = 60
HASH_SPACE = 1 << HASH_BITS
DEFAULT_ROWS_PER_BUCKET = 2_000_000


def seeded_digest(seed: int | str, key: Column) -> Column:
    """Hex MD5 of ``'<seed>:<key>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def digest_number(digest: Column) -> Column:
    """The first 15 hex digits of a digest as a non-negative 60-bit integer."""
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def _bucket_count(n: int, rows_per_bucket: int) -> int:
    return max(1, math.ceil(n / rows_per_bucket))


def positions(
    df: DataFrame,
    order_cols: Sequence[str],
    bucket_key: str,
    part_cols: Sequence[str] = (),
    weight_col: str | None = None,
    uniform: bool = False,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    out_col: str = "position",
) -> DataFrame:
    """Add the exact 0-based position of each row within ``part_cols``.

    Rows are ordered by ``order_cols``; ``bucket_key`` is a numeric column that
    never decreases along that order (usually its first column).  With
    ``uniform`` the key is taken to be spread evenly over [0, 2^60) and buckets
    are equal ranges; otherwise bucket edges come from approximate quantiles.
    With ``weight_col`` a row counts as that many rows and its position is
    where its block starts.
    """
    parts = list(part_cols)
    n = df.count()
    buckets = _bucket_count(n, rows_per_bucket)
    if buckets == 1:
        bucketed = df.withColumn("_bucket", F.lit(0.0))
    elif uniform:
        width = HASH_SPACE // buckets + 1
        bucketed = df.withColumn("_bucket", F.floor(F.col(bucket_key) / F.lit(width)).cast("double"))
    else:
        probs = [i / buckets for i in range(1, buckets)]
        edges = sorted(set(df.approxQuantile(bucket_key, probs, 1.0 / (4 * buckets))))
        splits = [-math.inf] + [float(e) for e in edges] + [math.inf]
        with_key = df.withColumn("_bucket_key", F.col(bucket_key).cast("double"))
        bucketed = (
            Bucketizer(splits=splits, inputCol="_bucket_key", outputCol="_bucket")
            .transform(with_key)
            .drop("_bucket_key")
        )
    w = F.col(weight_col) if weight_col else F.lit(1)
    counts = bucketed.groupBy(*parts, "_bucket").agg(F.sum(w).cast("bigint").alias("_n"))
    # One row per (partition, bucket): the running sum is over a small table.
    running = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    joined = bucketed.join(bounded_broadcast(offsets), [*parts, "_bucket"])
    within = Window.partitionBy(*parts, "_bucket").orderBy(*order_cols)
    if weight_col:
        start = F.sum(w).over(within.rowsBetween(Window.unboundedPreceding, -1))
        pos = F.col("_offset") + F.coalesce(start, F.lit(0))
    else:
        pos = F.col("_offset") + F.row_number().over(within) - 1
    return joined.withColumn(out_col, pos.cast("bigint")).drop("_bucket", "_offset")


def row_index(df: DataFrame, order_col: str, out_col: str = "row_index",
              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Number rows 0..n-1 by ``order_col`` (which should be unique)."""
    return positions(df, [order_col], order_col, out_col=out_col, rows_per_bucket=rows_per_bucket)


def sample_n(df: DataFrame, n: int, seed: int, key_col: str) -> DataFrame:
    """Exactly ``n`` distinct rows (all if fewer), chosen by a seeded hash of ``key_col``.

    The choice is a bounded top-n on the hash, so it is independent of how the
    data is partitioned, and every row can be drawn.
    """
    digest = seeded_digest(seed, F.col(key_col))
    return (
        df.withColumn("_h", digest)
        .orderBy("_h", key_col)
        .limit(n)
        .drop("_h")
    )


def largest_remainder_quotas(class_counts: DataFrame, class_col: str, count_col: str,
                             fraction: float, out_col: str = "quota") -> DataFrame:
    """Share ``ceil(fraction * n)`` among classes in proportion to size.

    Each class gets the floor of its exact share; the rows left over go to the
    classes with the largest remainders, ties to the smaller class value.  The
    input has one row per class, so the windows here run over a small table.
    """
    total_w = Window.partitionBy()
    df = class_counts.withColumn("_total", F.sum(count_col).over(total_w))
    df = df.withColumn("_target", F.ceil(F.lit(fraction) * F.col("_total")).cast("bigint"))
    # Products of two row counts need more than 64 bits on very large tables.
    scaled = F.col("_target").cast("decimal(19,0)") * F.col(count_col).cast("decimal(19,0)")
    rest = scaled % F.col("_total").cast("decimal(19,0)")
    df = df.withColumn("_floor", ((scaled - rest) / F.col("_total").cast("decimal(19,0)")).cast("bigint"))
    df = df.withColumn("_rem", rest.cast("bigint"))
    df = df.withColumn("_left", F.col("_target") - F.sum("_floor").over(total_w))
    order = Window.orderBy(F.desc("_rem"), F.asc(class_col))
    df = df.withColumn("_rank", F.row_number().over(order))
    quota = F.col("_floor") + F.when(F.col("_rank") <= F.col("_left"), 1).otherwise(0)
    return df.select(class_col, count_col, quota.cast("bigint").alias(out_col))


def split_stratified(
    df: DataFrame,
    class_col: str,
    key_col: str,
    fraction: float = 0.2,
    seed: int = 11,
    min_class_rows: int = 2,
    held_out: str = "dev",
    kept: str = "train",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Mark ``ceil(fraction * n)`` rows as held out, shared among classes by size.

    Classes with fewer than ``min_class_rows`` rows are left out.  Within a
    class, the rows with the smallest seeded hash of ``key_col`` are held out.
    """
    counts = df.groupBy(class_col).agg(F.count(F.lit(1)).alias("_class_rows"))
    counts = counts.where(F.col("_class_rows") >= min_class_rows)
    quotas = largest_remainder_quotas(counts, class_col, "_class_rows", fraction, "_quota")
    kept_rows = df.join(bounded_broadcast(quotas.select(class_col, "_quota")), class_col)
    digest = seeded_digest(seed, F.col(key_col))
    hashed = kept_rows.withColumn("_h", digest).withColumn("_hn", digest_number(F.col("_h")))
    ranked = positions(hashed, ["_h", key_col], "_hn", part_cols=[class_col], uniform=True,
                       rows_per_bucket=rows_per_bucket, out_col="_pos")
    split = F.when(F.col("_pos") < F.col("_quota"), F.lit(held_out)).otherwise(F.lit(kept))
    return ranked.withColumn("split", split).drop("_h", "_hn", "_pos", "_quota")


def _row_text(cols: Sequence[str]) -> Column:
    """A text that is equal for two rows exactly when all ``cols`` are equal."""
    parts = [F.coalesce(F.concat(F.lit("v"), F.col(f"`{c}`").cast("string")), F.lit("n")) for c in cols]
    return F.concat_ws("\u0001", *parts)


def split_random(
    df: DataFrame,
    fraction: float = 0.3,
    seed: int = 42,
    held_out: str = "test",
    kept: str = "train",
    chunk_rows: int = 100_000,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Mark exactly ``ceil(fraction * n)`` rows as held out, without stratifying.

    Rows need no key: equal rows are interchangeable, so the table is first
    reduced to distinct rows with their copy counts (a partially aggregated
    shuffle, safe when one row repeats very often).  Distinct rows are ordered
    by a seeded hash of their content and each gets the number of its copies
    that fall before the cut.  Copies are then rebuilt in chunks of at most
    ``chunk_rows``, spread across tasks, so a heavily repeated row is not
    expanded by one task.
    """
    cols = df.columns
    n = df.count()
    target = math.ceil(fraction * n)
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_copies"))
    digest = seeded_digest(seed, _row_text(cols))
    hashed = grouped.withColumn("_h", digest).withColumn("_hn", digest_number(F.col("_h")))
    ranked = positions(hashed, ["_h"], "_hn", weight_col="_copies",
                       uniform=True, rows_per_bucket=rows_per_bucket, out_col="_start")
    held = F.least(F.greatest(F.lit(target) - F.col("_start"), F.lit(0)), F.col("_copies"))
    ranked = ranked.withColumn("_held", held.cast("bigint"))
    chunks = ranked.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / chunk_rows).cast("int")))
    )
    lo = F.col("_chunk").cast("bigint") * chunk_rows
    size = F.least(F.col("_copies") - lo, F.lit(chunk_rows))
    chunk_held = F.least(F.greatest(F.col("_held") - lo, F.lit(0)), size)
    chunks = chunks.withColumn("_size", size.cast("int")).withColumn("_chunk_held", chunk_held.cast("int"))
    spread = chunks.repartition("_h", "_chunk")
    labels = F.concat(
        F.array_repeat(F.lit(held_out), F.col("_chunk_held")),
        F.array_repeat(F.lit(kept), F.col("_size") - F.col("_chunk_held")),
    )
    out = spread.withColumn("split", F.explode(labels))
    return out.select(*[F.col(f"`{c}`") for c in cols], "split")
