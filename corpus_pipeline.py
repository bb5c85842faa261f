"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, base_dir) and returns the documents that go on, with
the columns they came with; the last one returns pieces placed in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import language_mixture, mixing, packing, simhash, suffix_dedup
from trendlens.llm.common import numbered_rows, read_documents
from trendlens.llm.tokens import vocabulary_path
from trendlens.session import new_folder


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents whose language can be told; without labelled languages to learn from, all stay."""
    model = language_mixture.fit_languages(docs)
    if not model.languages:
        return docs
    found = language_mixture.predict_languages(docs, model)
    return found.where(F.col("lang_pred") != language_mixture.UNDETERMINED).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each SimHash group: the one with the smallest id, the first written among equal ids."""
    rows = numbered_rows(docs)
    groups = simhash.near_duplicate_groups(rows.select(F.col("place").alias("doc_id"), "row.text"))
    ids = rows.select("place", F.col("row.doc_id").alias("id"))
    order = F.struct(F.col("id").isNull(), "id", "place")
    first = (
        groups.select(F.col("doc_id").alias("place"), "component_id")
        .join(ids, "place")
        .groupBy("component_id")
        .agg(F.min(order)["place"].alias("place"))
    )
    return rows.join(first, "place", "left_semi").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that still recur; every document stays."""
    return suffix_dedup.without_repeats(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their targets, in training order.

    A document of which the mix takes less than half is left out, as is an empty one.
    """
    rows = numbered_rows(docs)
    # Documents without an id are drawn by their text.
    drawn = rows.select(F.coalesce("row.doc_id", F.xxhash64("row.text")).alias("doc_id"), "row.text", "row.source", "place")
    uses = mixing.mix_sources(drawn, keep=("place",)).select("place", "size", F.explode("passes").alias("use"))
    uses = uses.where(F.col("use.taken") * 2 >= F.col("size")).select("place", "use.position")
    return rows.join(uses, "place").orderBy("position", "row.doc_id", "place").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the mix and place it in sequences of at most 4096 tokens, numbered in training order."""
    return packing.pack_documents_in_order(docs, vocabulary_path())


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each result before the next stage reads it."""
    docs = read_documents(spark, base_dir)
    for name, stage in STAGES:
        path = new_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
