"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps column order and types stable, lets the
Parquet scan prune columns and push filters, and avoids an inference pass over
the data.  Tables are stored one per ``<base_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VIDEO_TRENDING_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("trending_time", T.TimestampNTZType()),
        T.StructField("title", T.StringType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("publish_time", T.TimestampNTZType()),
        T.StructField("tags", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("view", T.LongType()),
        T.StructField("like", T.LongType()),
        T.StructField("dislike", T.LongType()),
        T.StructField("comment_count", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

TRENDING_EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)

CATEGORY_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField(
            "snippet",
            T.StructType(
                [
                    T.StructField("channelId", T.StringType()),
                    T.StructField("title", T.StringType()),
                    T.StructField("assignable", T.BooleanType()),
                ]
            ),
        ),
    ]
)

CATEGORY_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("items", T.ArrayType(CATEGORY_ITEM_SCHEMA)),
    ]
)

CHURN_SCHEMA = T.StructType(
    [
        T.StructField("customerID", T.StringType()),
        T.StructField("UpdatedAt", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("SeniorCitizen", T.StringType()),
        T.StructField("Partner", T.StringType()),
        T.StructField("PhoneService", T.StringType()),
        T.StructField("StreamingTV", T.StringType()),
        T.StructField("InternetService", T.StringType()),
        T.StructField("PaperlessBilling", T.StringType()),
        T.StructField("tenure", T.LongType()),
        T.StructField("MonthlyCharges", T.DoubleType()),
        T.StructField("TotalCharges", T.DoubleType()),
        T.StructField("Churn", T.StringType()),
    ]
)

EMOJI_DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("emoji", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("emoji_group", T.StringType()),
        T.StructField("code_points", T.StringType()),
    ]
)

LANGUAGE_TEXTS_SCHEMA = T.StructType(
    [
        T.StructField("text_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

SCHEMAS = {
    "video_trending": VIDEO_TRENDING_SCHEMA,
    "trending_exports": TRENDING_EXPORTS_SCHEMA,
    "category_docs": CATEGORY_DOCS_SCHEMA,
    "churn_customers": CHURN_SCHEMA,
    "emoji_dictionary": EMOJI_DICTIONARY_SCHEMA,
    "language_texts": LANGUAGE_TEXTS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema, if any."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Named access to the tables of one folder: ``Tables(spark, d).video_trending``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
