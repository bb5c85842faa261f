"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints at most 2 * r bits apart share a value within r bits of both.
So every distinct fingerprint is sent to all values within r bits, and those that
meet at a value are linked.  A value attracts at most as many fingerprints as lie
within r bits of it, so no group grows with the data.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trendlens.llm.common import cut_lineage, map_slices, read_documents
from trendlens.llm.components import connected_components

HASH_SEED = 42
LOW_BITS = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, words_each: int) -> list[int]:
    """XXH64 of every run of ``words_each`` words, joined by single spaces.

    A shorter text is one run; a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = ends - np.diff(ends, prepend=0)
    last = min(words_each, len(words)) - 1
    runs = map(joined.__getitem__, map(slice, starts[: len(words) - last].tolist(), (ends[last:] - 1).tolist()))
    return list(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)))


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text the 64-bit value whose bits are set in over half its hashes.

    One bit of every byte is summed at a time, in runs of at most 255 hashes so
    that a byte holds the sum.
    """
    out = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return out
    n = counts[filled]
    runs = -(-n // 255)
    first_run = np.cumsum(runs) - runs
    starts = np.repeat(np.cumsum(n) - n, runs) + 255 * (np.arange(runs.sum()) - np.repeat(first_run, runs))
    value = np.zeros(len(filled), np.uint64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LOW_BITS, starts)
        ones = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first_run, axis=0)
        places = np.uint64(1) << np.arange(bit, 64, 8, dtype=np.uint64)
        value |= ((2 * ones > n[:, None]) * places).sum(axis=1, dtype=np.uint64)
    out[filled] = value
    return out


def fingerprints(docs: DataFrame, words_each: int = 3) -> DataFrame:
    """doc_id and the 64-bit SimHash of each whole text (null or no words: 0)."""

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = rows.column("text").cast(pa.binary()).to_numpy(zero_copy_only=False)
        parts = [np.array(shingle_hashes(t, words_each), np.uint64) for t in texts]
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        value = majority_bits(np.concatenate(parts), counts)
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(value.view(np.int64))], names=["doc_id", "fingerprint"]
        )

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, fingerprint long")


def ball_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_bits``.

    All values that meet at a point are within ``max_bits`` of each other, so each
    is linked to the next one only: the same groups with far fewer links.
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even: each side covers half the distance")
    flips = [sum(1 << b for b in bits) for r in range(max_bits // 2 + 1) for bits in combinations(range(64), r)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in flips])
    points = values.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("point")
    )
    previous = F.lag("fingerprint").over(W.partitionBy("point").orderBy("fingerprint"))
    links = points.select(previous.alias("a"), F.col("fingerprint").alias("b")).where(F.col("a").isNotNull())
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def near_duplicate_groups(docs: DataFrame, words_each: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id (the smallest linked doc_id) of every row.

    Texts with equal fingerprints form one class before any comparison, however
    many there are.  A null doc_id keeps its row and never names a group unless
    the group has no other id.
    """
    marked = cut_lineage(fingerprints(docs, words_each))
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(ball_links(classes, max_bits))
    classes = classes.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("class"), "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(names, "component").select("class", "component_id")
    return marked.join(classes, F.col("fingerprint") == F.col("class")).select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_documents(spark, base_dir))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
