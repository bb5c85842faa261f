"""Preparing trending texts for category learning, and the jobs around it.

The chain is: second-half snapshots -> language tags for title and
description -> rows tagged Indonesian on either side -> the first row of each
title -> emoji replaced by names -> one ``all_text`` column.  Category
documents supply titles for category ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions import emoji as em
from trendlens.functions import language as lg
from trendlens.ml import evaluation as ev
from trendlens.operators import ranking
from trendlens.operators import trending as tr
from trendlens.session import new_folder, stored
from trendlens.sources import documents
from trendlens.sources.tables import Tables

TARGET_LANGUAGE = "id"
SAMPLE_SEED = 11


# Languages ---------------------------------------------------------------------

def store_profile(spark: SparkSession, language_texts: DataFrame) -> DataFrame:
    """Fit the n-gram profile, write it as a table, and return the stored table."""
    return stored(lg.fit_profile(language_texts), "language-profile")


def tag_title_and_description(df: DataFrame, profile: DataFrame) -> DataFrame:
    tagged = lg.tag_language(df, "title", profile, "title_lang")
    return lg.tag_language(tagged, "description", profile, "desc_lang")


def language_profile_fit_job(spark, base_dir):
    """Learn and store the per-language character n-gram profile."""
    return store_profile(spark, Tables(spark, base_dir).language_texts)


def detect_language_job(spark, base_dir):
    """Language of title and description for every snapshot."""
    t = Tables(spark, base_dir)
    profile = store_profile(spark, t.language_texts)
    snaps = t.video_trending.select("snapshot_id", "title", "description")
    return tag_title_and_description(snaps, profile).select("snapshot_id", "title_lang", "desc_lang")


def language_detection_report_job(spark, base_dir, folds: int = 5):
    """How well the tagger does on labelled sentences that its profile was not learned from."""
    fold = F.pmod(F.col("text_id"), F.lit(folds)).cast("int")
    texts = Tables(spark, base_dir).language_texts.where(F.col("text").isNotNull())
    profiles = stored(lg.fit_held_out_profiles(texts, fold, folds), "held-out-profiles")
    rows = texts.select("text", fold.alias("fold"), F.lower(F.trim("lang")).alias("label"))
    tagged = lg.tag_language(rows, "text", profiles, "tag", parts=["fold"])
    return ev.classification_report(tagged, "label", "tag")


def sample_snapshots_job(spark, base_dir, n: int = 10, seed: int = SAMPLE_SEED):
    """Exactly ``n`` second-half snapshots chosen by a seeded hash."""
    base = tr.second_half_snapshots(Tables(spark, base_dir).video_trending)
    return ranking.sample_n(base, n, seed, "snapshot_id")


def language_sample_job(spark, base_dir, n: int = 10, seed: int = SAMPLE_SEED):
    """Spot check: a seeded sample with lower-cased texts and their language tags."""
    t = Tables(spark, base_dir)
    profile = store_profile(spark, t.language_texts)
    base = tr.second_half_snapshots(t.video_trending)
    sample = ranking.sample_n(base, n, seed, "snapshot_id").select(
        "snapshot_id", F.lower("title").alias("title"), F.lower("description").alias("description")
    )
    tagged = tag_title_and_description(sample, profile)
    return tagged.select("snapshot_id", "title", "title_lang", "description", "desc_lang")


def language_by_category_job(spark, base_dir):
    """Second-half snapshots and videos per (category, title language)."""
    t = Tables(spark, base_dir)
    profile = store_profile(spark, t.language_texts)
    base = tr.second_half_snapshots(t.video_trending).select("category_id", "video_id", "title")
    tagged = lg.tag_language(base, "title", profile, "title_lang")
    return tagged.groupBy("category_id", "title_lang").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_distinct("video_id").alias("videos")
    )


# The Indonesian chain --------------------------------------------------------------

@dataclass
class Prepared:
    first: DataFrame      # first row of each title, stored
    dictionary: DataFrame


def keep_first(df: DataFrame, key: str, order_col: str, cols: list[str]) -> DataFrame:
    """Per key (nulls form one group), the row with the smallest ``order_col``.

    A grouped ``min`` over a struct leading with ``order_col`` aggregates
    partially in each task, so a key with very many rows stays cheap.
    """
    others = [c for c in cols if c not in (key, order_col)]
    best = df.groupBy(key).agg(F.min(F.struct(order_col, *others)).alias("_first"))
    return best.select(key, "_first.*").select(*cols)


def first_of_texts(rows: DataFrame) -> DataFrame:
    """Per title, description and category, the smallest snapshot_id (null before all others)."""
    first = F.when(F.bool_and(F.col("snapshot_id").isNotNull()), F.min("snapshot_id"))
    return rows.groupBy("title", "description", "category_id").agg(first.alias("snapshot_id"))


def rows_in_language(spark: SparkSession, base_dir: str, target: str = TARGET_LANGUAGE,
                     repeats: bool = True) -> DataFrame:
    """Second-half snapshots whose title or description is tagged ``target``.

    Without ``repeats``, only the first snapshot of those with the same texts and category.
    """
    t = Tables(spark, base_dir)
    base = tr.second_half_snapshots(t.video_trending).select("snapshot_id", "title", "description", "category_id")
    base = base if repeats else first_of_texts(base)
    tagged = tag_title_and_description(base, store_profile(spark, t.language_texts))
    return tagged.where((F.col("title_lang") == target) | (F.col("desc_lang") == target))


def prepare(spark: SparkSession, base_dir: str, target: str = TARGET_LANGUAGE) -> Prepared:
    """The first row of each title in the target language.

    A video trends for days with the same texts, so languages are found once for each different text.
    Emoji are looked for in titles and in descriptions, so these rows are read several times.
    """
    first = keep_first(rows_in_language(spark, base_dir, target, repeats=False), "title", "snapshot_id",
                       ["snapshot_id", "title", "description", "category_id"])
    return Prepared(stored(first, "first-rows"), Tables(spark, base_dir).emoji_dictionary)


def filter_language_job(spark, base_dir):
    rows = rows_in_language(spark, base_dir)
    return rows.select("snapshot_id", "title", "description", "category_id", "title_lang", "desc_lang")


def dedup_keep_first_job(spark, base_dir):
    return prepare(spark, base_dir).first


def row_index_job(spark, base_dir):
    first = prepare(spark, base_dir).first
    return ranking.row_index(first.select("snapshot_id"), "snapshot_id").select("row_index", "snapshot_id")


def all_matches(p: Prepared) -> DataFrame:
    titles = em.find_emoji(p.first, ["snapshot_id"], "title", p.dictionary).withColumn("field", F.lit("title"))
    descs = em.find_emoji(p.first, ["snapshot_id"], "description", p.dictionary).withColumn(
        "field", F.lit("description")
    )
    return titles.unionByName(descs).select("snapshot_id", "field", "emoji", "name")


def emoji_matches_job(spark, base_dir):
    return all_matches(prepare(spark, base_dir))


def emoji_count_job(spark, base_dir):
    """Title emoji matches: (title, emoji) pairs and titles with any emoji."""
    p = prepare(spark, base_dir)
    found = em.find_emoji(p.first, ["snapshot_id"], "title", p.dictionary)
    return found.agg(F.count(F.lit(1)).alias("pairs"), F.count_distinct("snapshot_id").alias("rows"))


def emoji_rows_job(spark, base_dir):
    """The full row for every title emoji match, one copy per match."""
    p = prepare(spark, base_dir)
    found = em.find_emoji(p.first, ["snapshot_id"], "title", p.dictionary).select("snapshot_id", "emoji")
    return found.join(p.first, "snapshot_id").select(
        "snapshot_id", "emoji", "title", "description", "category_id"
    )


def demojized(p: Prepared) -> DataFrame:
    out = em.demojize(p.first, ["snapshot_id"], "title", p.dictionary, "title_emoji")
    return em.demojize(out, ["snapshot_id"], "description", p.dictionary, "desc_emoji")


def demojize_job(spark, base_dir):
    return demojized(prepare(spark, base_dir)).select("snapshot_id", "title_emoji", "desc_emoji")


def with_all_text(p: Prepared) -> DataFrame:
    d = demojized(p)
    return d.select(
        "snapshot_id", "category_id",
        F.concat(F.col("title_emoji"), F.lit(" "), F.col("desc_emoji")).alias("all_text"),
    )


def concat_text_job(spark, base_dir):
    return with_all_text(prepare(spark, base_dir))


def prepared_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole preparation and store the result; returns the stored table."""
    path = new_folder(spark, "prepared-text")
    with_all_text(prepare(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


def indonesian_text_prep_job(spark, base_dir):
    return prepared_texts(spark, base_dir)


# Categories -------------------------------------------------------------------------

def json_items_scan_job(spark, base_dir):
    return documents.category_items(Tables(spark, base_dir).category_docs)


def category_lookup_build_job(spark, base_dir):
    """Build the id-to-title lookup from the category document and store it."""
    lookup = documents.category_lookup(Tables(spark, base_dir).category_docs)
    path = new_folder(spark, "category-lookup")
    lookup.write.parquet(path)
    return spark.read.parquet(path)


def trending_with_category_job(spark, base_dir):
    t = Tables(spark, base_dir)
    base = tr.second_half_snapshots(t.video_trending).select("snapshot_id", "category_id")
    return documents.with_category_title(base, t.category_docs).select("snapshot_id", "category_id", "category_title")


def category_engagement_job(spark, base_dir):
    t = Tables(spark, base_dir)
    base = tr.second_half_snapshots(t.video_trending)
    stats = base.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_distinct("video_id").alias("videos"),
        F.count_distinct("title").alias("titles"),
    )
    return documents.with_category_title(stats, t.category_docs).select(
        "category_id", "category_title", "snapshots", "videos", "titles"
    )


def emoji_usage_by_language_job(spark, base_dir):
    """Distinct titles per (title language, dictionary emoji), over all snapshots."""
    t = Tables(spark, base_dir)
    profile = store_profile(spark, t.language_texts)
    titles = t.video_trending.where(F.col("title").isNotNull()).select("title").distinct()
    titles = titles.withColumn("_tid", F.xxhash64("title")).withColumn("_tid2", F.xxhash64(F.lit("\u0001"), "title"))
    tagged = lg.tag_language(titles, "title", profile, "title_lang")
    found = em.find_emoji(tagged, ["_tid", "_tid2", "title_lang"], "title", t.emoji_dictionary)
    return found.groupBy("title_lang", "emoji", "name").agg(F.count(F.lit(1)).alias("titles"))
