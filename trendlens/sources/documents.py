"""The category list document: flattening and the id-to-title lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.joins import bounded_broadcast
from trendlens.sources.tables import CATEGORY_DOCS_SCHEMA


def read_category_json(spark: SparkSession, path: str) -> DataFrame:
    """Read category documents stored as JSON, one document per file, with the declared schema."""
    return spark.read.schema(CATEGORY_DOCS_SCHEMA).option("multiLine", "true").json(path)


def category_items(docs: DataFrame) -> DataFrame:
    """One row per element of ``items``: doc_id, 0-based position, id, title, channel_id, assignable."""
    items = docs.select("doc_id", F.posexplode("items").alias("position", "item"))
    return items.select(
        "doc_id",
        F.col("position").cast("bigint").alias("position"),
        F.col("item.id").alias("id"),
        F.col("item.snippet.title").alias("title"),
        F.col("item.snippet.channelId").alias("channel_id"),
        F.col("item.snippet.assignable").alias("assignable"),
    )


def category_lookup(docs: DataFrame) -> DataFrame:
    """(category_id, title) per distinct non-null item id; the last element with the id wins.

    "Last" follows documents in doc_id order, then array order.  A missing
    title on the last element gives null.
    """
    items = category_items(docs).where(F.col("id").isNotNull())
    return items.groupBy(F.col("id").alias("category_id")).agg(
        F.max_by("title", F.struct("doc_id", "position")).alias("title")
    )


def known_category_ids(docs: DataFrame) -> DataFrame:
    """The non-null ids of all listed categories, in the column ``id``."""
    return category_items(docs).where(F.col("id").isNotNull()).select("id")


def with_category_title(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``category_title``, the lookup's title of ``category_id``; null without a match."""
    lookup = category_lookup(docs).select(F.col("category_id").alias("_lookup_id"), F.col("title").alias("category_title"))
    known = F.col("category_id").cast("string") == F.col("_lookup_id")
    return df.join(bounded_broadcast(lookup), known, "left").drop("_lookup_id")
