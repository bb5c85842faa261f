"""One history of trending snapshots from the store and from CSV exports.

Both sources may hold the same snapshot, a video seen trending at one time, in several
versions.  The history has the version that arrived last, and how many there were.

All versions are kept in a table to which only rows it lacks are added.  The history is
made from it part by part; a part is made anew exactly when its version counts do not
add up to the rows kept for it.  Merging again, also after a run that stopped halfway,
therefore changes nothing that is up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.joins import bounded_broadcast
from trendlens.session import new_folder, path_exists, stored
from trendlens.sources.csv_files import append_new, parse_exports
from trendlens.sources.tables import Tables

SNAPSHOT = ["video_id", "trending_time"]
CONTENT = ["title", "channel_name", "publish_time", "tags", "category_id", "view", "like", "dislike", "comment_count", "description"]
# What tells an input row from all others; record_no is 0 for stored snapshots.
ROW_KEY = ["source", "row_id", "record_no"]
PARTS = 32
LATEST_SCHEMA = (
    "video_id string, trending_time timestamp_ntz, title string, channel_name string, publish_time timestamp_ntz, tags string, "
    "category_id long, view long, like long, dislike long, comment_count long, description string, source string, "
    "arrived_at timestamp_ntz, versions long, part int, made int"
)


def stored_versions(snapshots: DataFrame) -> DataFrame:
    """Rows of the snapshot store as versions."""
    return snapshots.select(
        *SNAPSHOT, *CONTENT, F.lit("store").alias("source"), F.col("ingested_at").alias("arrived_at"),
        F.col("snapshot_id").alias("row_id"), F.lit(0).cast("bigint").alias("record_no"),
    )


def exported_versions(exports: DataFrame) -> DataFrame:
    """Typed records of CSV exports as versions; records without a video or a time are left out."""
    records, _ = parse_exports(exports)
    files = bounded_broadcast(exports.select("export_id", F.col("exported_at").alias("arrived_at")))
    return records.where(F.col("video_id").isNotNull() & F.col("trending_time").isNotNull()).join(files, "export_id").select(
        *SNAPSHOT, *CONTENT, F.lit("export").alias("source"), "arrived_at", F.col("export_id").alias("row_id"), "record_no"
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per snapshot, the whole version that arrived last, and the number of versions.

    Ties go to the store, then to the larger row_id and record_no.  Versions combine inside each
    task, so a snapshot repeated very often is never gathered.
    """
    order = [F.col("arrived_at"), (F.col("source") == "store").alias("first"), F.col("row_id"), F.col("record_no")]
    best = F.max(F.struct(*order, *CONTENT, "source")).alias("_best")
    found = versions.groupBy("part", *SNAPSHOT).agg(best, F.count(F.lit(1)).alias("versions"))
    return found.select("part", *SNAPSHOT, *[f"_best.{c}" for c in [*CONTENT, "source", "arrived_at"]], "versions")


class SnapshotHistory:
    """The history under ``path``: ``versions`` holds all input rows, ``latest`` the result."""

    def __init__(self, spark: SparkSession, path: str, parts: int = PARTS):
        self.spark, self.path, self.parts = spark, path.rstrip("/"), parts

    def _newest(self) -> dict[int, int]:
        """The highest ``made`` of each part, taken from folder names (part=3/made=1) without reading rows."""
        folder = f"{self.path}/latest"
        if not path_exists(self.spark, folder):
            return {}
        newest: dict[int, int] = {}
        for file in self.spark.read.schema(LATEST_SCHEMA).parquet(folder).inputFiles():
            part, made = (int(name.partition("=")[2]) for name in file.split("/")[-3:-1])
            newest[part] = max(made, newest.get(part, made))
        return newest

    def _latest(self, newest: dict[int, int]) -> DataFrame:
        """The rows that count: of each part those made last."""
        if not newest:
            return self.spark.createDataFrame([], LATEST_SCHEMA)
        folder = f"{self.path}/latest"
        return self.spark.read.schema(LATEST_SCHEMA).option("basePath", folder).parquet(
            *[f"{folder}/part={part}/made={made}" for part, made in newest.items()]
        )

    def read(self) -> DataFrame:
        """One row per snapshot."""
        return self._latest(self._newest()).drop("part", "made")

    def merge(self, versions: DataFrame) -> int:
        """Add the rows of ``versions`` that are new; returns how many parts were made anew."""
        part = F.pmod(F.xxhash64(*SNAPSHOT), F.lit(self.parts)).cast("int")
        kept = append_new(self.spark, versions.withColumn("part", part), f"{self.path}/versions", ROW_KEY)
        newest = self._newest()
        # Before anything is listed, every part has to be made and there is nothing to compare.
        if newest:
            listed = self._latest(newest).groupBy("part").agg(F.sum("versions").alias("listed"))
            counts = kept.groupBy("part").agg(F.count(F.lit(1)).alias("n")).join(listed, "part", "left")
            # At most one row per part.
            touched = [r.part for r in counts.where(~F.col("n").eqNullSafe(F.col("listed"))).collect()]
            if not touched:
                return 0
            kept = kept.where(F.col("part").isin(touched))
        made = 1 + max(newest.values(), default=0)
        latest = latest_versions(kept).withColumn("made", F.lit(made))
        latest.repartition("part").write.mode("append").partitionBy("part", "made").parquet(f"{self.path}/latest")
        return sum(m == made for m in self._newest().values())


def trending_history_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the snapshot store and all CSV exports into a new history."""
    t = Tables(spark, base_dir)
    history = SnapshotHistory(spark, new_folder(spark, "trending-history"))
    exported = stored(exported_versions(t.trending_exports), "exported-versions")
    history.merge(stored_versions(t.video_trending).unionByName(exported))
    return history.read()
