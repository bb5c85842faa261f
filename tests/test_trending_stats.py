import pytest
from trendlens.plans import trending_stats as ts
from trendlens.plans.reference_sql import reference_sql

JOBS = {
    "second_half_snapshots": ts.second_half_snapshots_job,
    "trending_head": ts.trending_head_job,
    "trending_time_range": ts.trending_time_range_job,
    "trending_table_shape": ts.trending_table_shape_job,
    "trending_column_info": ts.trending_column_info_job,
    "daily_counts": ts.daily_counts_job,
    "distinct_daily_counts": ts.distinct_daily_counts_job,
    "trending_duration": ts.trending_duration_job,
    "top_trending": ts.top_trending_job,
    "engagement_stats": ts.engagement_stats_job,
    "top_liked": ts.top_liked_job,
    "top_viewed": ts.top_viewed_job,
    "top_disliked": ts.top_disliked_job,
    "late_snapshots": ts.late_snapshots_job,
    "trending_days_per_video": ts.trending_days_per_video_job,
    "channel_trending_stats": ts.channel_trending_stats_job,
}


def test_duration_order_longest_first(spark, sf01):
    rows = ts.trending_duration_job(spark, sf01).collect()
    keys = [(-r.trending_duration, r.title) for r in rows]
    assert keys == sorted(keys)


def test_approx_distinct_titles_within_five_percent(spark, sf01):
    from pyspark.sql import functions as F

    from trendlens.sources.tables import Tables

    approx = ts.approx_daily_distinct_titles_job(spark, sf01)
    exact = (
        Tables(spark, sf01).video_trending.groupBy(F.to_date("trending_time").alias("day"))
        .agg(F.countDistinct("title").alias("exact"))
    )
    joined = approx.join(exact, "day", "full").collect()
    assert joined
    for r in joined:
        assert r.approx_titles is not None and r.exact is not None
        assert abs(r.approx_titles - r.exact) <= 0.05 * r.exact


def test_small_case_statistics(spark):
    import datetime as dt

    from trendlens.operators import trending as tr

    d = dt.datetime
    rows = [
        (0, "A", "a", d(2021, 6, 30), 5, 1, 0),
        (1, "A", "a", d(2021, 7, 1), 10, 2, 1),
        (2, "A", "a2", d(2021, 7, 2), 30, 6, None),
        (3, "B", None, d(2021, 7, 1), 99, 9, 9),
        (4, "B", "b", d(2021, 7, 2), 20, 1, 7),
        (5, "C", "c", d(2022, 1, 5), 50, 5, 5),
        (6, "C", "c", d(2022, 7, 1), 40, 3, None),
        (7, None, "n", d(2021, 7, 2), 1, 1, 1),
    ]
    schema = "row_id long, title string, description string, trending_time timestamp_ntz, view long, like long, dislike long"
    base = tr.second_half_snapshots(spark.createDataFrame(rows, schema))
    assert sorted(r.row_id for r in base.collect()) == [1, 2, 4, 6, 7]
    daily = {str(r.day): r.snapshots for r in tr.daily_counts(base).collect()}
    assert daily == {"2021-07-01": 1, "2021-07-02": 3, "2022-07-01": 1}
    dur = {r.title: r.trending_duration for r in tr.title_duration(base).collect()}
    assert dur == {"A": 2, "B": 1, "C": 1}
    stats = {r.title: r for r in tr.engagement_stats(base).collect()}
    assert (stats["A"].view_min, stats["A"].view_max, stats["A"].view_mean, stats["A"].view_sum) == (10, 30, 20.0, 40)
    assert (stats["C"].dislike_min, stats["C"].dislike_max, stats["C"].dislike_mean, stats["C"].dislike_sum) == (None, None, None, 0)
    full = tr.engagement_stats(base)
    assert [r.title for r in tr.top_by_metric(full, "like").collect()] == ["A", "C", "B"]
    assert [r.title for r in tr.top_by_metric(full, "view").collect()] == ["C", "A", "B"]
    assert [r.title for r in tr.top_by_metric(full, "dislike").collect()] == ["B", "A", "C"]
