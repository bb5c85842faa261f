"""Whole-study reports and data-quality jobs.

The reports run several analyses over one input, write each result as a
table under one report folder, and return a compact summary.  The base rows
are stored once and read back, so the analyses share one scan instead of
recomputing the filter for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import profile
from trendlens.operators import quality as qa
from trendlens.operators import trending as tr
from trendlens.session import new_folder
from trendlens.sources import documents
from trendlens.sources.tables import Tables

TOP_K = 10


# Trending data quality ----------------------------------------------------------------

def duplicate_snapshots_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of snapshot rows equal in every column but snapshot_id (nulls equal)."""
    groups = qa.repeat_groups(Tables(spark, base_dir).video_trending)
    return groups.select("first_snapshot_id", "copies", "video_id", "trending_time")


def trending_quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per data-quality check; repeat and late rows are written to a quarantine table."""
    t = Tables(spark, base_dir)
    snaps = t.video_trending
    known = documents.known_category_ids(t.category_docs)
    qa.late_and_repeat_rows(snaps).write.parquet(new_folder(spark, "trending-quarantine"))
    return qa.check_counts(snaps, known)


# Trending statistics -------------------------------------------------------------------

def ranked_lists(base: DataFrame, k: int = TOP_K) -> DataFrame:
    """The four top-k title lists stacked: list, rank, title, measure."""
    durations = tr.title_duration(base)
    stats = tr.engagement_stats(base)
    lists = [("duration", durations, "trending_duration")] + [
        (m, stats, f"{m}_max") for m in tr.ENGAGEMENT_METRICS[::-1]
    ]
    out = None
    for name, df, measure in lists:
        top = tr.top_k(df.select("title", measure), measure, k).select(
            F.lit(name).alias("list"), "rank", "title", F.col(measure).cast("bigint").alias("measure")
        )
        out = top if out is None else out.unionByName(top)
    return out


def trending_statistics_report_job(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """Profile the second-half snapshots, write daily, duration, engagement and top-k tables.

    Returns the four top-k lists stacked.
    """
    snaps = Tables(spark, base_dir).video_trending
    folder = new_folder(spark, "trending-statistics")
    tr.time_range_by_stage(snaps).write.parquet(f"{folder}/time_range")
    tr.shape_by_stage(snaps).write.parquet(f"{folder}/shape")
    tr.second_half_snapshots(snaps).write.parquet(f"{folder}/base")
    base = spark.read.parquet(f"{folder}/base")
    tr.column_info(base).write.parquet(f"{folder}/column_info")
    tr.daily_counts(base).write.parquet(f"{folder}/daily_counts")
    tr.title_duration(base).write.parquet(f"{folder}/duration")
    tr.engagement_stats(base).write.parquet(f"{folder}/engagement")
    ranked_lists(base, k).write.parquet(f"{folder}/top_lists")
    return spark.read.parquet(f"{folder}/top_lists")


# Churn exploration ---------------------------------------------------------------------

def churn_profile_report_job(spark: SparkSession, base_dir: str, target: str = "Churn") -> DataFrame:
    """Counts, class shares, per-class histograms and categorical counts of the churn table.

    Each part is written as its own table; the result stacks them as
    (section, feature, value, class, bin, rows, share).
    """
    churn = Tables(spark, base_dir).churn_customers
    folder = new_folder(spark, "churn-profile")
    counts = profile.count_distinct(churn, "customerID", out="customers")
    shares = profile.class_shares(churn, target)
    hist = profile.class_histogram(churn, target)
    cats = profile.category_class_counts(churn, class_col=target)
    for name, df in (("counts", counts), ("class_shares", shares), ("histograms", hist),
                     ("category_counts", cats)):
        df.write.parquet(f"{folder}/{name}")

    def part(name):
        return spark.read.parquet(f"{folder}/{name}")

    none_s, none_l, none_d = F.lit(None).cast("string"), F.lit(None).cast("bigint"), F.lit(None).cast("double")
    c = part("counts")
    stacked = [
        c.select(F.lit("rows").alias("section"), none_s.alias("feature"), none_s.alias("value"),
                 none_s.alias("class"), none_l.alias("bin"), F.col("rows").cast("bigint").alias("rows"),
                 none_d.alias("share")),
        c.select(F.lit("customers"), none_s, none_s, none_s, none_l, F.col("customers").cast("bigint"), none_d),
        part("class_shares").select(F.lit("class_share"), none_s, none_s, F.col(target), none_l,
                                    F.col("rows").cast("bigint"), F.col("share")),
        part("histograms").select(F.lit("histogram"), "feature", none_s, F.col(target), "bin",
                                  F.col("rows").cast("bigint"), none_d),
        part("category_counts").select(F.lit("category_count"), "feature", "value", F.col(target), none_l,
                                       F.col("rows").cast("bigint"), none_d),
    ]
    out = stacked[0]
    for s in stacked[1:]:
        out = out.union(s)
    return out
