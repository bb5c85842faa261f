"""Studies of the prepared Indonesian texts: what sets categories apart, which videos are alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.ml import text_features as tf
from trendlens.ml.keywords import class_keywords
from trendlens.ml.similar_texts import similar_texts
from trendlens.plans import category_models as cm
from trendlens.plans import churn as ch
from trendlens.plans.text_prep import prepared_texts
from trendlens.session import stored
from trendlens.sources.tables import Tables


def texts_with_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepared_texts(spark, base_dir).where(F.col("all_text").isNotNull())


def category_keywords_job(spark, base_dir):
    """The words of each category's texts, with how strongly each word goes with the category."""
    tokens = tf.tokenize(texts_with_text(spark, base_dir)).select("category_id", "tokens")
    return class_keywords(stored(tokens, "category-tokens"), "category_id")


def similar_videos_job(spark, base_dir, top: int = 5):
    """For every prepared video, the others whose title and description are most alike; written as a table."""
    rows = texts_with_text(spark, base_dir)
    fit = tf.fit_tfidf(rows, cm.FINAL_MIN_DF, cm.MAX_DF)
    features = tf.features_of(fit, rows).select("snapshot_id", "features")
    return stored(similar_texts(features, len(fit.terms), "snapshot_id", top), "similar-videos")


def split_feature_sizes_job(spark, base_dir):
    """Rows and feature columns of the train and evaluation tables of the category and the churn model."""
    texts = cm.split_prepared(spark, prepared_texts(spark, base_dir))
    train = tf.tokenize(texts.where(F.col("split") == "train"))
    terms = tf.learn_vocabulary(train, cm.COMPARE_MIN_DF, cm.MAX_DF)[0].count()
    churn = ch.split_churn(spark, ch.encode_churn(spark, Tables(spark, base_dir).churn_customers).encoded).rows
    grid = spark.createDataFrame(
        [("category", "train", terms), ("category", "dev", terms),
         ("churn", "train", len(ch.FEATURES)), ("churn", "test", len(ch.FEATURES))],
        "task string, split string, features long",
    )
    marked = texts.select(F.lit("category").alias("task"), "split").unionAll(churn.select(F.lit("churn"), "split"))
    sizes = marked.groupBy("task", "split").agg(F.count(F.lit(1)).alias("rows"))
    return grid.join(sizes, ["task", "split"], "left").select("task", "split", F.coalesce("rows", F.lit(0)).alias("rows"), "features")
