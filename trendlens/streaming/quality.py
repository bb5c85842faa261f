"""Data-quality counts kept up to date while snapshots arrive.

Most checks look at one row.  Two compare rows that may arrive any time apart: exact
repeats, and snapshots whose rows differ.  Every micro-batch therefore adds the counts of
each version of a snapshot to a table; a replayed batch adds nothing.  The totals come
from one pass over that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.operators import quality
from trendlens.streaming.jobs import CONTENT_COLUMNS, StreamFolders, run_stream, snapshot_stream
from trendlens.streaming.tables import BatchAppendTable, null_safe_key

VERSION = ["snapshot", "version"]


def run_quality_counts(spark: SparkSession, landing_dir: str, folders: StreamFolders,
                       known_category_ids: DataFrame, files_per_trigger: int = 1) -> DataFrame:
    """Count the data problems of arriving snapshots; returns (check, rows) over all that have arrived."""
    stream = snapshot_stream(spark, landing_dir, files_per_trigger)
    joined, checks = quality.row_checks(stream, known_category_ids)
    flagged = joined.select(
        F.unhex(null_safe_key(["video_id", "trending_time"])).alias("snapshot"), F.unhex(null_safe_key(CONTENT_COLUMNS)).alias("version"),
        *[F.coalesce(condition, F.lit(False)).cast("bigint").alias(name) for name, condition in checks.items()],
    )
    sums = [F.sum(name).alias(name) for name in checks]
    schema = T.StructType([T.StructField(name, T.BinaryType()) for name in VERSION] + [T.StructField(name, T.LongType()) for name in checks])
    table = BatchAppendTable(spark, folders.table, schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.append(batch.groupBy(*VERSION).agg(*sums), batch_id)

    run_stream(flagged, folders.checkpoint, handle)
    versions = table.read().groupBy(*VERSION).agg(*sums)
    snapshots = versions.groupBy("snapshot").agg(*sums, F.count(F.lit(1)).alias("versions"))
    repeat = F.sum(F.col("rows") - F.col("versions")).alias("repeat")
    restated = F.count(F.when(F.col("versions") > 1, F.lit(1))).alias("restated")
    return quality.as_check_rows(snapshots.agg(*sums, repeat, restated))
