"""Data-quality checks on trending snapshots.

Repeats are rows equal in every column but the arrival position (nulls
equal).  They are found by grouping on all those columns or on hashes of them,
which Spark aggregates partially before the shuffle, so a row repeated very
often is still counted cheaply.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.operators.joins import bounded_broadcast
from trendlens.operators.trending import seconds_between
from trendlens.streaming.tables import null_safe_key

BLANK_RE = r"(?U)^\s*$"


def content_columns(df: DataFrame, id_col: str = "snapshot_id") -> list[str]:
    return [c for c in df.columns if c != id_col]


def repeat_groups(df: DataFrame, id_col: str = "snapshot_id") -> DataFrame:
    """One row per group of two or more repeats: first id, copies, and all content columns."""
    cols = [F.col(f"`{c}`") for c in content_columns(df, id_col)]
    groups = df.groupBy(*cols).agg(F.min(id_col).alias("first_snapshot_id"), F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2)


def repeated_rows(df: DataFrame, id_col: str = "snapshot_id", others: dict[str, Column] | None = None) -> DataFrame:
    """Rows that repeat a row with a lower id (every copy after the first), with ``check`` "repeat".

    Rows that meet a condition of ``others`` are found in the same pass and have its name as
    ``check``; a row comes once for each check that flags it.

    Rows are matched on a digest of their content columns; the per-digest
    first id is one row per group, so a heavily repeated row is one join key
    on the large side only, which adaptive execution splits.
    """
    digest = null_safe_key(content_columns(df, id_col))
    keyed = df.withColumn("_content_key", digest)
    firsts = keyed.groupBy("_content_key").agg(F.min(id_col).alias("_first"))
    checks = {"repeat": F.col(id_col) > F.col("_first"), **(others or {})}
    flags = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in checks.items()]))
    # Few rows are flagged; the others are dropped before the costlier explode.
    flagged = keyed.join(firsts, "_content_key").where(reduce(or_, checks.values()))
    return flagged.select(*df.columns, F.explode(flags).alias("check"))


def version_keys(df: DataFrame) -> list[Column]:
    """Two independent 64-bit hashes of the content columns; together they tell the versions of a snapshot apart."""
    columns = [F.col(f"`{c}`") for c in content_columns(df)]
    # A hash passes over nulls, so where they are is hashed too.
    parts = [*columns, *[c.isNull() for c in columns]]
    return [F.xxhash64(*parts).alias("_v1"), F.xxhash64(F.lit(1), *parts).alias("_v2")]


def is_late(hours: float = 24.0) -> Column:
    """True for rows that arrived more than ``hours`` after they were seen trending."""
    return seconds_between(F.col("ingested_at"), F.col("trending_time")) > F.lit(hours * 3600)


def row_checks(df: DataFrame, known_category_ids: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """``df`` joined with the known categories, and the condition of each check that looks at one row alone."""
    known = known_category_ids.select(F.col("id").alias("_known")).distinct()
    joined = df.join(bounded_broadcast(known), F.col("category_id").cast("string") == F.col("_known"), "left")
    return joined, {
        "rows": F.lit(True),
        "null_title": F.col("title").isNull(),
        "null_description": F.col("description").isNull(),
        "blank_description": F.col("description").rlike(BLANK_RE),
        "null_like": F.col("like").isNull(),
        "null_dislike": F.col("dislike").isNull(),
        "late": is_late(),
        "publish_after_trending": F.col("publish_time") > F.col("trending_time"),
        "unknown_category": F.col("_known").isNull(),
    }


def as_check_rows(one_row: DataFrame) -> DataFrame:
    """A row with one column per check as (check, rows) rows."""
    return one_row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("rows")) for c in one_row.columns
    ])))


def check_counts(df: DataFrame, known_category_ids: DataFrame) -> DataFrame:
    """(check, rows) for every check over all rows of ``df``.

    All counts come from one scan: they are summed for each version of a snapshot, then for each snapshot.
    """
    joined, checks = row_checks(df, known_category_ids)
    versions = joined.groupBy("video_id", "trending_time", *version_keys(df)).agg(
        *[F.count(F.when(condition, F.lit(1))).alias(name) for name, condition in checks.items()]
    )
    sums = [F.sum(name).alias(name) for name in checks]
    snapshots = versions.groupBy("video_id", "trending_time").agg(*sums, F.count(F.lit(1)).alias("_versions"))
    repeat = (F.sum("rows") - F.sum("_versions")).alias("repeat")
    restated = F.count(F.when(F.col("_versions") > 1, F.lit(1))).alias("restated")
    return as_check_rows(snapshots.agg(*sums, repeat, restated))


def late_and_repeat_rows(df: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Rows set aside by the report, with the check that flagged them."""
    return repeated_rows(df, others={"late": is_late(late_hours)})
