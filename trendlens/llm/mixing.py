"""Mixing sources to target weights along a curriculum.

Each source has a target number of words and a weight that changes over the run.
Integrating the weight gives the words the source has supplied by any moment;
inverting that demand gives every document its training position.  Everything is
DataFrame work on one narrow row per document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trendlens.llm.common import cut_lineage, read_documents

WORD = r"[^\x20\x09-\x0D]+"
DOCS_PER_SLOT = 4096
# Weight and ramp of the sources in order of name, repeating.  A ramp of 0.5 lets a
# source's share grow from half its weight to one and a half times; -0.5 is the reverse.
SOURCE_PLAN = ((3.0, 0.5), (1.0, 0.0), (2.0, -0.5))


def source_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Target words of each row of ``sources`` (source_size, weight).

    The targets share ``share`` times all words in proportion to weight, and none
    exceeds ``max_repeats`` times its source's size: the excess goes to the others.
    With sources ordered by the level at which they fill up, every prefix taken as
    full gives a lower bound on the final level, and the largest bound is the level.
    """
    cap = F.col("source_size") * max_repeats
    everything = W.partitionBy(F.lit(0))
    by_level = everything.orderBy(F.col("source_size") / F.col("weight"), "source_order")
    earlier, later = by_level.rowsBetween(W.unboundedPreceding, -1), by_level.rowsBetween(0, W.unboundedFollowing)
    wanted = F.sum("source_size").over(everything) * F.lit(share)
    level = (wanted - F.coalesce(F.sum(cap).over(earlier), F.lit(0))) / F.sum("weight").over(later)
    return (
        sources.withColumn("bound", level)
        .withColumn("level", F.max("bound").over(everything))
        .withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.col("level")))
        .drop("bound", "level")
    )


def position_of(supplied: Column, ramp: Column) -> Column:
    """The moment (0 to 1) at which a source has supplied the given share of its target.

    The weight runs linearly from 1 - ramp to 1 + ramp, so the supplied share at
    t is t + ramp * (t * t - t); this is its inverse.
    """
    flat = 1 - ramp
    return 2 * supplied / F.greatest(flat + F.sqrt(flat * flat + 4 * ramp * supplied), F.lit(1e-12))


def mix_sources(
    docs: DataFrame, share: float = 1.5, max_repeats: int = 2, keep: tuple[str, ...] = ()
) -> DataFrame:
    """How many words of each document the mix takes, and when.

    Returns doc_id, source, size (words; a null text has none), source_size,
    target (of its source), taken (words taken, repeats counted) and passes: for
    each time the document is used, the words taken and the training position.
    Within a source, documents follow a hash of their id; the last one reached is
    taken in part, so a source meets its target exactly.  A null source is a
    source of its own, ordered last.  The ``keep`` columns stay and tell rows of one
    id apart.
    """
    sized = cut_lineage(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            "source",
            *keep,
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("draw", F.shiftrightunsigned(F.xxhash64("doc_id"), 1))
    )
    # Slots of the hash range split each source into short runs, a hot one too.
    slots = max(1, math.ceil(sized.count() / DOCS_PER_SLOT))
    sized = sized.withColumn("slot", F.floor(F.col("draw") / float(1 << 63) * slots))
    runs = sized.groupBy("source", "slot").agg(F.sum("size").alias("run_size"))

    sources = runs.groupBy("source").agg(F.sum("run_size").alias("source_size"))
    by_name = W.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    plan = F.array(*[F.struct(F.lit(w).alias("weight"), F.lit(r).alias("ramp")) for w, r in SOURCE_PLAN])
    sources = (
        sources.withColumn("source_order", F.row_number().over(by_name) - 1)
        .withColumn("plan", F.get(plan, F.col("source_order") % len(SOURCE_PLAN)))
        .select("source", "source_size", "source_order", "plan.weight", "plan.ramp")
    )
    targets = source_targets(sources, share, max_repeats).withColumnRenamed("source", "target_source")

    before = W.partitionBy("source").orderBy("slot").rowsBetween(W.unboundedPreceding, -1)
    runs = (
        runs.withColumn("run_start", F.coalesce(F.sum("run_size").over(before), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("target_source")))
        .select(
            F.col("source").alias("run_source"), F.col("slot").alias("run_slot"), "run_start", "source_size",
            "target", "ramp",
        )
    )
    in_run = W.partitionBy("source", "slot").orderBy("draw", "doc_id", "size", *keep).rowsBetween(W.unboundedPreceding, -1)
    start = F.col("run_start") + F.coalesce(F.sum("size").over(in_run), F.lit(0))
    placed = sized.join(
        runs, F.col("source").eqNullSafe(F.col("run_source")) & (F.col("slot") == F.col("run_slot"))
    ).withColumn("start", start)

    wanted = F.round("target").cast("long")

    def one_pass(number: int) -> Column:
        begin = F.col("start") + F.col("source_size") * number
        taken = F.greatest(F.lit(0), F.least(F.col("size"), wanted - begin))
        supplied = F.least(begin / F.greatest(F.col("target"), F.lit(1.0)), F.lit(1.0))
        return F.struct(taken.alias("taken"), position_of(supplied, F.col("ramp")).alias("position"))

    return (
        placed.withColumn("passes", F.array(*[one_pass(n) for n in range(max_repeats)]))
        .withColumn("taken", sum((F.col("passes")[n]["taken"] for n in range(max_repeats)), F.lit(0).cast("long")))
        .withColumn("passes", F.filter("passes", lambda p: p["taken"] > 0))
        .select("doc_id", "source", "size", "source_size", "target", "taken", "passes", *keep)
    )


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's share in the default mix, in order of first use; unused ones last."""
    mixed = mix_sources(read_documents(spark, base_dir))
    return mixed.withColumn("position", F.get("passes", F.lit(0))["position"]).orderBy(
        F.col("position").asc_nulls_last(), "doc_id"
    )
