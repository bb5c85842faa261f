"""How counters of a video changed from one snapshot to the next, and when a video first trended.

Neighbouring snapshots are compared within each calendar month of a video, and then
the months with each other, so a video with very many snapshots is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendlens.operators.trending import seconds_between

COUNTERS = ("view", "like")


def latest_versions(snapshots: DataFrame, columns: tuple[str, ...] = COUNTERS) -> DataFrame:
    """One row per (video_id, trending_time): ``columns`` of the version that arrived last.

    Equal arrival times go to the larger snapshot_id.  Repeats combine inside each task.
    """
    version = F.max(F.struct("ingested_at", "snapshot_id", *columns)).alias("_v")
    rows = snapshots.groupBy("video_id", "trending_time").agg(version)
    return rows.select("video_id", "trending_time", *[F.col(f"_v.{c}").alias(c) for c in columns])


def _largest(jump: Column, time: Column) -> Column:
    """The largest jump of a group and its earliest time, as a struct; null jumps are passed over."""
    return F.min(F.when(jump.isNotNull(), F.struct((-jump).alias("fall"), time.alias("time"))))


def video_growth(snapshots: DataFrame) -> DataFrame:
    """Per video: first and last counters, and the largest rise of ``view`` between neighbouring snapshots.

    Restated snapshots count once, in their latest version.  ``jump`` is negative where
    views only fell, and null with ``jump_time`` for a single snapshot.
    """
    rows = latest_versions(snapshots).withColumn("month", F.trunc("trending_time", "month"))
    within = Window.partitionBy("video_id", "month").orderBy("trending_time")
    rows = rows.withColumn("jump", F.col("view") - F.lag("view").over(within))
    point = F.struct("trending_time", "view", "like")
    months = rows.groupBy("video_id", "month").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min(point).alias("first"), F.max(point).alias("last"),
        _largest(F.col("jump"), F.col("trending_time")).alias("best"),
    )
    # One row per month of a video: this window holds as many rows as the calendar has months.
    across = Window.partitionBy("video_id").orderBy("month")
    months = months.withColumn("jump", F.col("first.view") - F.lag("last.view").over(across))
    videos = months.groupBy("video_id").agg(
        F.sum("snapshots").alias("snapshots"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.min("best").alias("inside"), _largest(F.col("jump"), F.col("first.trending_time")).alias("between"),
    )
    best = F.least("inside", "between")
    return videos.select(
        "video_id", "snapshots",
        F.col("first.trending_time").alias("first_time"), F.col("last.trending_time").alias("last_time"),
        F.col("first.view").alias("view_first"), F.col("last.view").alias("view_last"),
        F.col("first.like").alias("like_first"), F.col("last.like").alias("like_last"),
        (-best["fall"]).alias("jump"), best["time"].alias("jump_time"),
    )


def hours_to_trend(snapshots: DataFrame) -> DataFrame:
    """Per video, from its first trending snapshot: category_id and hours since its upload.

    Equal times go to the lowest snapshot_id.  Hours are negative where the upload is later.
    """
    first = F.min(F.struct("trending_time", "snapshot_id", "publish_time", "category_id")).alias("_f")
    rows = snapshots.groupBy("video_id").agg(first)
    seconds = seconds_between(F.col("_f.trending_time"), F.col("_f.publish_time"))
    return rows.select("video_id", F.col("_f.category_id").alias("category_id"), (seconds.cast("double") / 3600).alias("hours"))
