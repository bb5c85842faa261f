"""Structured Streaming jobs over arriving trending snapshots.

Snapshots arrive as parquet files in a landing folder and are read with the
declared schema.  Every job keeps its progress in a checkpoint folder and
writes through a sink that ignores a replayed micro-batch, so stopping a job
and starting it again with the same folders loses and repeats nothing.  Each
``run_*`` function processes what has arrived and returns when it is done
(``availableNow``); calling it again later picks up new files only.

* ``run_snapshot_ingest``: appends each snapshot unless an earlier one repeats
  it exactly (all columns but ``snapshot_id``, nulls equal).
* ``run_daily_counts``: per calendar day of ``trending_time``, rows and
  distinct videos, counting a row only when it was ingested at most 15 days
  after it trended.
* ``run_title_duration``: per title, rows and first and last trending time,
  kept in Spark's state store and merged into a table as titles change.
* ``run_language_tagging``: language of title and description per snapshot,
  from a profile learned before the stream starts.
* ``run_category_scoring``: category predicted by a saved text model for
  every arriving snapshot whose title or description is Indonesian.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.functions import emoji as em
from trendlens.operators.joins import bounded_broadcast
from trendlens.operators.trending import seconds_between
from trendlens.plans.text_prep import TARGET_LANGUAGE, tag_title_and_description
from trendlens.sources.tables import VIDEO_TRENDING_SCHEMA
from trendlens.streaming.tables import BatchAppendTable, KeyedStateTable, null_safe_key

LATENESS_ALLOWANCE = "15 days"
CONTENT_COLUMNS = [f.name for f in VIDEO_TRENDING_SCHEMA.fields if f.name != "snapshot_id"]


def snapshot_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Snapshots arriving in ``landing_dir``, read with the declared schema, oldest files first."""
    return (spark.readStream.schema(VIDEO_TRENDING_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing_dir))


def run_stream(stream: DataFrame, checkpoint_dir: str, handler=None, output_mode: str = "append") -> None:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).outputMode(output_mode)
    query = writer.foreachBatch(handler).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@dataclass
class StreamFolders:
    """Where one streaming job keeps its checkpoint and its output table."""

    checkpoint: str
    table: str


# Ingest without repeats ---------------------------------------------------------------

INGEST_SCHEMA = T.StructType(list(VIDEO_TRENDING_SCHEMA.fields) + [
    T.StructField("content_key", T.StringType()), T.StructField("ingested_second", T.LongType()),
])


def ingested_second() -> Column:
    """Whole seconds from 1970 to ``ingested_at``: a number, as Parquet scans skip no files by a timestamp without time zone."""
    return seconds_between(F.col("ingested_at"), F.lit("1970-01-01").cast("timestamp_ntz")).cast("bigint")


def first_of_repeats(batch: DataFrame) -> DataFrame:
    """Within a batch, per content key, the row with the lowest snapshot_id.

    A grouped ``min`` over a struct leading with snapshot_id combines map-side,
    so a row repeated a great many times is reduced before the shuffle.
    """
    keyed = batch.withColumn("content_key", null_safe_key(CONTENT_COLUMNS))
    best = keyed.groupBy("content_key").agg(F.min(F.struct("snapshot_id", *CONTENT_COLUMNS)).alias("_r"))
    return best.select("_r.*", "content_key").withColumn("ingested_second", ingested_second()).select(*INGEST_SCHEMA.fieldNames())


def possible_originals(earlier: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of ``earlier`` that ``batch`` may repeat: a repeat has the same ``ingested_at``.

    Snapshots are stored as they come in, so files of other times are skipped and a batch costs
    the same however long the table is.  Rows without a second are always among them.
    """
    span = batch.agg(F.min(ingested_second()).alias("lo"), F.max(ingested_second()).alias("hi")).first()
    second = F.col("ingested_second")
    return earlier.where(second.isNull() | second.between(span.lo, span.hi))


def run_snapshot_ingest(spark: SparkSession, landing_dir: str, folders: StreamFolders,
                        files_per_trigger: int = 1) -> DataFrame:
    """Append arriving snapshots to the snapshot table, dropping exact repeats of earlier rows."""
    table = BatchAppendTable(spark, folders.table, INGEST_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = table.committed()
        if batch_id in done:
            return
        firsts = first_of_repeats(batch)
        if done:
            seen = possible_originals(table.read(done), batch).select("content_key")
            firsts = firsts.join(seen, "content_key", "left_anti")
        table.append(firsts, batch_id, done)

    run_stream(snapshot_stream(spark, landing_dir, files_per_trigger), folders.checkpoint, handle)
    return table.read().drop("content_key", "ingested_second")


# Daily counts ---------------------------------------------------------------------------

DAY_VIDEO_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("video_id", T.StringType()),
    T.StructField("snapshots", T.LongType()),
])
DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("snapshots", T.LongType()),
    T.StructField("videos", T.LongType()),
])


def within_allowance(df: DataFrame, allowance: str = LATENESS_ALLOWANCE) -> DataFrame:
    """Rows ingested no later than ``allowance`` after their trending time."""
    return df.where(F.col("ingested_at") <= F.col("trending_time") + F.expr(f"INTERVAL {allowance}"))


def run_daily_counts(spark: SparkSession, landing_dir: str, folders: StreamFolders,
                     files_per_trigger: int = 1) -> DataFrame:
    """Keep the per-day table of counted snapshots and distinct videos up to date.

    Each batch adds its (day, video, rows) counts to a partial-count table and
    then recomputes only the days it touched; distinct videos stay exact
    because the partial counts keep video ids per day.
    """
    partials = BatchAppendTable(spark, f"{folders.table}/day_video", DAY_VIDEO_SCHEMA)
    daily = KeyedStateTable(spark, f"{folders.table}/daily", ["day"], DAILY_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counted = within_allowance(batch).withColumn("day", F.to_date("trending_time"))
        per_video = counted.groupBy("day", "video_id").agg(F.count(F.lit(1)).alias("snapshots"))
        partials.append(per_video, batch_id)
        if batch_id <= daily.last_batch():
            return
        days = per_video.select("day").distinct()
        touched = partials.read().join(bounded_broadcast(days), "day", "left_semi")
        changed = touched.groupBy("day").agg(
            F.sum("snapshots").cast("bigint").alias("snapshots"),
            F.count_distinct("video_id").alias("videos"),
        )
        daily.merge(changed, batch_id)

    run_stream(snapshot_stream(spark, landing_dir, files_per_trigger), folders.checkpoint, handle)
    return daily.read()


# Title durations ---------------------------------------------------------------------------

DURATION_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()), T.StructField("trending_duration", T.LongType()),
    T.StructField("trending_start_date", T.TimestampNTZType()),
    T.StructField("trending_last_date", T.TimestampNTZType()),
])


def run_title_duration(spark: SparkSession, landing_dir: str, folders: StreamFolders,
                       files_per_trigger: int = 1) -> DataFrame:
    """Per title: rows, first and last trending time, upserted as titles change.

    The running aggregate lives in Spark's state store (update mode emits
    only the titles a batch changed); each batch's changed titles replace
    their rows in the duration table.  Late rows simply update their title.
    """
    table = KeyedStateTable(spark, folders.table, ["title"], DURATION_SCHEMA)
    stream = snapshot_stream(spark, landing_dir, files_per_trigger).where(F.col("title").isNotNull())
    running = stream.groupBy("title").agg(
        F.count(F.lit(1)).alias("trending_duration"),
        F.min("trending_time").alias("trending_start_date"),
        F.max("trending_time").alias("trending_last_date"),
    )

    def handle(changed: DataFrame, batch_id: int) -> None:
        table.merge(changed, batch_id)

    run_stream(running, folders.checkpoint, handle, output_mode="update")
    return table.read()


# Language tags and category scores -------------------------------------------------------

TAGS_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()), T.StructField("title_lang", T.StringType()),
    T.StructField("desc_lang", T.StringType()),
])
SCORES_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()), T.StructField("predicted_category_id", T.LongType()),
])


def run_language_tagging(spark: SparkSession, landing_dir: str, folders: StreamFolders,
                         profile: DataFrame, files_per_trigger: int = 1) -> DataFrame:
    """Tag every arriving snapshot with the languages of its title and description."""
    table = BatchAppendTable(spark, folders.table, TAGS_SCHEMA)
    profile = profile.persist(StorageLevel.MEMORY_AND_DISK)

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = table.committed()
        if batch_id in done:
            return
        rows = batch.select("snapshot_id", "title", "description")
        table.append(tag_title_and_description(rows, profile), batch_id, done)

    run_stream(snapshot_stream(spark, landing_dir, files_per_trigger), folders.checkpoint, handle)
    profile.unpersist()
    return table.read()


def text_keys() -> list[Column]:
    """Two independent 64-bit hashes of title and description; together they identify both texts."""
    return [F.xxhash64("title", "description").alias("_k1"), F.xxhash64(F.lit("\u0001"), "title", "description").alias("_k2")]


def different_texts(rows: DataFrame, profile: DataFrame, target: str = TARGET_LANGUAGE) -> DataFrame:
    """(title, description, _k1, _k2) once for each different pair of texts tagged ``target`` on either side."""
    texts = rows.select("title", "description").distinct().select("*", *text_keys())
    tagged = tag_title_and_description(texts, profile)
    return tagged.where((F.col("title_lang") == target) | (F.col("desc_lang") == target)).drop("title_lang", "desc_lang")


def with_all_text(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(_k1, _k2, all_text): emoji named, title and description joined."""
    named = em.demojize(texts, ["_k1", "_k2"], "title", dictionary, "title_emoji")
    named = em.demojize(named, ["_k1", "_k2"], "description", dictionary, "desc_emoji")
    return named.select("_k1", "_k2", F.concat("title_emoji", F.lit(" "), "desc_emoji").alias("all_text"))


def run_category_scoring(spark: SparkSession, landing_dir: str, folders: StreamFolders,
                         profile: DataFrame, dictionary: DataFrame, model_dir: str,
                         files_per_trigger: int = 1) -> DataFrame:
    """Predict the category of each arriving Indonesian snapshot with the model saved in ``model_dir``.

    A video trends for days with the same texts, so a batch's languages and categories are found once for
    each different pair of title and description.
    """
    model = PipelineModel.load(model_dir)
    table = BatchAppendTable(spark, folders.table, SCORES_SCHEMA)
    profile = profile.persist(StorageLevel.MEMORY_AND_DISK)
    dictionary = dictionary.persist(StorageLevel.MEMORY_AND_DISK)

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = table.committed()
        if batch_id in done:
            return
        rows = batch.where(F.col("title").isNotNull() & F.col("description").isNotNull())
        # Emoji are looked for in titles and in descriptions, and the model reads the joined texts more than once.
        texts = different_texts(rows, profile).persist(StorageLevel.MEMORY_AND_DISK)
        joined = with_all_text(texts, dictionary).persist(StorageLevel.MEMORY_AND_DISK)
        scores = model.transform(joined).select("_k1", "_k2", "predicted_category_id")
        table.append(rows.select("snapshot_id", *text_keys()).join(scores, ["_k1", "_k2"]), batch_id, done)
        joined.unpersist()
        texts.unpersist()

    run_stream(snapshot_stream(spark, landing_dir, files_per_trigger), folders.checkpoint, handle)
    profile.unpersist()
    dictionary.unpersist()
    return table.read()
