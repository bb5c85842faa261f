"""Trending-list statistics over snapshot rows.

Every statistic here is one aggregation with map-side partial aggregation, so a
title or day that holds a large share of the rows is combined inside each task
before the shuffle and never lands whole in one task.  Rankings use
``orderBy(...).limit(k)``, which Spark plans as a bounded top-k
(TakeOrderedAndProject) instead of a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SECOND_HALF_MONTHS = (7, 12)
ENGAGEMENT_METRICS = ("view", "like", "dislike")


def month_between(df: DataFrame, ts_col: str = "trending_time",
                  first_month: int = SECOND_HALF_MONTHS[0],
                  last_month: int = SECOND_HALF_MONTHS[1]) -> DataFrame:
    """Rows whose timestamp month lies in [first_month, last_month], any year."""
    month = F.month(F.col(ts_col))
    return df.where((month >= first_month) & (month <= last_month))


def drop_nulls(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Rows where every column of ``subset`` is non-null (empty text is kept)."""
    missing = [c for c in subset if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.na.drop(how="any", subset=list(subset))


def second_half_snapshots(snapshots: DataFrame, ts_col: str = "trending_time",
                          text_col: str = "description") -> DataFrame:
    """The rows every trending statistic uses: July to December, with a description."""
    return drop_nulls(month_between(snapshots, ts_col), [text_col])


def time_range(df: DataFrame, ts_col: str = "trending_time") -> DataFrame:
    """One row: earliest and latest timestamp and the row count."""
    return df.agg(
        F.min(ts_col).alias("first_time"),
        F.max(ts_col).alias("last_time"),
        F.count(F.lit(1)).alias("rows"),
    )


def time_range_by_stage(snapshots: DataFrame, ts_col: str = "trending_time") -> DataFrame:
    """Time range and row count of all rows and of the July-December rows, in one scan."""
    in_half = (F.month(ts_col) >= SECOND_HALF_MONTHS[0]) & (F.month(ts_col) <= SECOND_HALF_MONTHS[1])
    ts = F.col(ts_col)
    row = snapshots.agg(
        F.min(ts).alias("all_first"),
        F.max(ts).alias("all_last"),
        F.count(F.lit(1)).alias("all_rows"),
        F.min(F.when(in_half, ts)).alias("half_first"),
        F.max(F.when(in_half, ts)).alias("half_last"),
        F.count(F.when(in_half, F.lit(1))).alias("half_rows"),
    )
    return row.select(
        F.inline(
            F.array(
                F.struct(F.lit("all").alias("stage"), F.col("all_first").alias("first_time"),
                         F.col("all_last").alias("last_time"), F.col("all_rows").alias("rows")),
                F.struct(F.lit("second_half").alias("stage"), F.col("half_first").alias("first_time"),
                         F.col("half_last").alias("last_time"), F.col("half_rows").alias("rows")),
            )
        )
    )


def table_shape(df: DataFrame) -> DataFrame:
    """One row: number of rows and number of columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("bigint").alias("columns")
    )


def shape_by_stage(snapshots: DataFrame, ts_col: str = "trending_time",
                   text_col: str = "description") -> DataFrame:
    """Row and column counts as loaded, after the month filter and after the null filter."""
    in_half = (F.month(ts_col) >= SECOND_HALF_MONTHS[0]) & (F.month(ts_col) <= SECOND_HALF_MONTHS[1])
    n_cols = F.lit(len(snapshots.columns)).cast("bigint")
    row = snapshots.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count(F.when(in_half, F.lit(1))).alias("second_half"),
        F.count(F.when(in_half & F.col(text_col).isNotNull(), F.lit(1))).alias("with_description"),
    )
    stages = ["loaded", "second_half", "with_description"]
    return row.select(
        F.inline(F.array(*[
            F.struct(F.lit(s).alias("stage"), F.col(s).alias("rows"), n_cols.alias("columns"))
            for s in stages
        ]))
    )


def sql_type_name(data_type) -> str:
    """Lower-case SQL name of a Spark type: bigint, string, timestamp_ntz, ..."""
    return data_type.simpleString().lower()


def column_info(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, SQL type and non-null count, from one aggregation."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    return counts.select(
        F.inline(F.array(*[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).cast("bigint").alias("position"),
                F.lit(sql_type_name(f.dataType)).alias("data_type"),
                F.col(f"c{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]))
    )


def daily_counts(df: DataFrame, ts_col: str = "trending_time") -> DataFrame:
    """Rows per calendar date of the timestamp; days without rows are absent."""
    return (
        df.where(F.col(ts_col).isNotNull())
        .groupBy(F.to_date(ts_col).alias("day"))
        .agg(F.count(F.lit(1)).alias("snapshots"))
    )


def distinct_daily_counts(daily: DataFrame) -> DataFrame:
    """Distinct per-day counts with the first day each appears and how many days have it."""
    return daily.groupBy("snapshots").agg(
        F.min("day").alias("first_day"), F.count(F.lit(1)).alias("days")
    )


def title_duration(df: DataFrame, key: str = "title", ts_col: str = "trending_time") -> DataFrame:
    """Per non-null key: number of rows and first and last timestamp."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("trending_duration"),
            F.min(ts_col).alias("trending_start_date"),
            F.max(ts_col).alias("trending_last_date"),
        )
    )


def sorted_duration(durations: DataFrame, key: str = "title") -> DataFrame:
    """Durations, longest first, ties by key ascending."""
    return durations.orderBy(F.desc("trending_duration"), F.asc(key))


def engagement_stats(df: DataFrame, key: str = "title",
                     metrics: Sequence[str] = ENGAGEMENT_METRICS) -> DataFrame:
    """Per non-null key: min, max, mean and sum of each metric.

    min, max and mean of a key without values are null; its sum is 0.
    """
    aggs: list[Column] = []
    for m in metrics:
        c = F.col(f"`{m}`")
        aggs += [
            F.min(c).alias(f"{m}_min"),
            F.max(c).alias(f"{m}_max"),
            F.avg(c).alias(f"{m}_mean"),
            F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"{m}_sum"),
        ]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def top_k(df: DataFrame, measure: str, k: int = 10, key: str = "title",
          rank_col: str = "rank") -> DataFrame:
    """The k rows with the largest ``measure`` (nulls last, ties by key), ranked 1..k.

    Spark plans ``orderBy().limit()`` as a bounded top-k per task, so only k
    rows per partition reach the final merge.
    """
    top = df.orderBy(F.desc_nulls_last(measure), F.asc(key)).limit(k)
    # The numbering runs over at most k rows.
    numbered = top.withColumn(
        rank_col,
        F.row_number().over(Window.orderBy(F.desc_nulls_last(measure), F.asc(key))).cast("bigint"),
    )
    return numbered.select(rank_col, *[c for c in df.columns])


def top_by_metric(stats: DataFrame, metric: str, k: int = 10, key: str = "title") -> DataFrame:
    """Top k keys by the peak of ``metric`` with that metric's four statistics."""
    cols = [key, f"{metric}_min", f"{metric}_max", f"{metric}_mean", f"{metric}_sum"]
    return top_k(stats.select(*cols), f"{metric}_max", k, key)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact seconds from ``earlier`` to ``later`` as a decimal, in any session time zone."""
    return (later - earlier).cast("interval second").cast("decimal(18,6)")


def late_rows(df: DataFrame, hours: float = 24.0, event_col: str = "trending_time",
              arrival_col: str = "ingested_at") -> DataFrame:
    """Rows whose arrival is more than ``hours`` after the event, with the delay in hours."""
    delay = seconds_between(F.col(arrival_col), F.col(event_col)).cast("double") / 3600
    return df.withColumn("delay_hours", delay).where(F.col("delay_hours") > F.lit(hours))


def days_per_key(df: DataFrame, key: str = "video_id", ts_col: str = "trending_time") -> DataFrame:
    """Per key: distinct trending days, first and last day, and the longest run of consecutive days.

    Consecutive days share ``day - dense position``; the run length is the size of
    that group.  Everything is grouped aggregation on (key, day) pairs, whose
    number per key is bounded by the calendar, so no window holds a large group.
    """
    days = df.where(F.col(key).isNotNull() & F.col(ts_col).isNotNull()).select(
        key, F.to_date(ts_col).alias("day")
    ).distinct()
    w = Window.partitionBy(key).orderBy("day")
    islands = days.withColumn(
        "island", F.date_sub(F.col("day"), F.row_number().over(w).cast("int"))
    )
    runs = islands.groupBy(key, "island").agg(
        F.count(F.lit(1)).alias("run"), F.min("day").alias("run_first"), F.max("day").alias("run_last")
    )
    return runs.groupBy(key).agg(
        F.sum("run").cast("bigint").alias("days"),
        F.min("run_first").alias("first_day"),
        F.max("run_last").alias("last_day"),
        F.max("run").cast("bigint").alias("longest_streak"),
    )
