"""Connected components of a link table, as rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.common import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node in ``links`` (a, b): its smallest reachable node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The number
    of rounds grows with the logarithm of the longest path.  Links keep their
    number or become fewer, and minima combine before each shuffle.  Nulls and
    self-links are ignored; an empty table gives an empty result.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = cut_lineage(pairs.where(F.col("a") > F.col("b")).distinct())
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("least"))
        larger = both.where(F.col("b") > F.col("a")).join(smallest, F.col("a") == F.col("node"))
        stars = larger.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()

        smallest = stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        smaller = stars.join(smallest, F.col("a") == F.col("node"))
        handed = smaller.where(F.col("b") > F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        kept = smallest.select(F.col("node").alias("a"), F.col("least").alias("b"))
        pairs = cut_lineage(handed.union(kept).distinct())
    roots = pairs.select(F.col("b").alias("node")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
