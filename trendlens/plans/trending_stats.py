"""Trending-statistics jobs over the ``video_trending`` table.

Each ``*_job(spark, base_dir)`` reads the tables of ``base_dir`` and returns
one result DataFrame.  ``trending_statistics_report_job`` runs the whole study
and writes its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import associations, growth
from trendlens.operators import trending as tr
from trendlens.operators.quantiles import exact_quantiles
from trendlens.sources import documents
from trendlens.sources.tables import Tables


def _second_half(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.second_half_snapshots(Tables(spark, base_dir).video_trending)


def second_half_snapshots_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshots from July to December of any year that have a description."""
    return _second_half(spark, base_dir)


def trending_head_job(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` snapshots in arrival order."""
    snaps = Tables(spark, base_dir).video_trending
    return snaps.orderBy("snapshot_id").limit(n)


def trending_time_range_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest trending time before and after the month filter."""
    return tr.time_range_by_stage(Tables(spark, base_dir).video_trending)


def trending_table_shape_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts as loaded, after the month filter and after the null filter."""
    return tr.shape_by_stage(Tables(spark, base_dir).video_trending)


def trending_column_info_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and non-null count of every column of the July-December snapshots."""
    return tr.column_info(tr.month_between(Tables(spark, base_dir).video_trending))


def daily_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.daily_counts(_second_half(spark, base_dir))


def distinct_daily_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.distinct_daily_counts(tr.daily_counts(_second_half(spark, base_dir)))


def trending_duration_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.sorted_duration(tr.title_duration(_second_half(spark, base_dir)))


def top_trending_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` titles with the most second-half snapshots."""
    durations = tr.title_duration(_second_half(spark, base_dir))
    return tr.top_k(durations, "trending_duration", k)


def engagement_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.engagement_stats(_second_half(spark, base_dir))


def top_liked_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    stats = tr.engagement_stats(_second_half(spark, base_dir), metrics=["like"])
    return tr.top_by_metric(stats, "like", k)


def top_viewed_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    stats = tr.engagement_stats(_second_half(spark, base_dir), metrics=["view"])
    return tr.top_by_metric(stats, "view", k)


def top_disliked_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    stats = tr.engagement_stats(_second_half(spark, base_dir), metrics=["dislike"])
    return tr.top_by_metric(stats, "dislike", k)


def late_snapshots_job(spark: SparkSession, base_dir: str, hours: float = 24.0) -> DataFrame:
    snaps = Tables(spark, base_dir).video_trending
    return tr.late_rows(snaps, hours).select(
        "snapshot_id", "video_id", "trending_time", "ingested_at", "delay_hours"
    )


def trending_days_per_video_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.days_per_key(Tables(spark, base_dir).video_trending)


def approx_daily_distinct_titles_job(spark: SparkSession, base_dir: str,
                                     lg_config_k: int = 14) -> DataFrame:
    """Per day, an HLL sketch estimate of distinct non-null titles.

    The DataSketches HLL sketch keeps an exact coupon list while a day is small
    and switches to 2^lg_config_k registers (relative error about
    1.04 / sqrt(2^lg_config_k), 0.8% at 14) when it grows.  Sketches are merged
    across tasks, so memory per day stays fixed however many rows it holds.
    """
    snaps = Tables(spark, base_dir).video_trending
    return (
        snaps.where(F.col("trending_time").isNotNull())
        .groupBy(F.to_date("trending_time").alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("title", lg_config_k)).cast("double")
             .alias("approx_titles"))
    )


def channel_trending_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel on second-half snapshots: distinct titles, snapshots, trending days and peak views.

    The per-title study lifted to channels.  Distinct counts are exact; a
    channel with a large share of the rows is combined partially in every
    task before the shuffle.
    """
    base = _second_half(spark, base_dir).where(F.col("channel_name").isNotNull())
    return base.groupBy("channel_name").agg(
        F.count_distinct("title").alias("titles"),
        F.count(F.lit(1)).alias("snapshots"),
        F.count_distinct(F.to_date("trending_time")).alias("trending_days"),
        F.max("view").alias("peak_views"),
    )


def tag_associations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags that go together on videos, and how much more often than chance."""
    return associations.tag_associations(Tables(spark, base_dir).video_trending)


def video_growth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and likes of each video at its first and last second-half snapshot, and its largest jump."""
    return growth.video_growth(_second_half(spark, base_dir))


def time_to_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles of the hours from upload to first trending, per category."""
    t = Tables(spark, base_dir)
    quartiles = exact_quantiles(growth.hours_to_trend(t.video_trending), "category_id", "hours")
    return documents.with_category_title(quartiles, t.category_docs).select(
        "category_id", "category_title", F.col("values").alias("videos"), "q25", "q50", "q75"
    )
