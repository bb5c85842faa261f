"""Latest-state tables: one row per key holding its most recent record.

``latest_per_key`` is a grouped ``max`` over a struct that leads with the
ordering column, so it aggregates partially inside each task and a key with
very many records is never gathered in one place.  Ties on the ordering
column resolve to the largest record, which keeps the result deterministic.

``LatestStateTable`` keeps such a table on storage and merges batches into it.
Each merge writes a new version folder and then a commit record naming every
batch merged so far; readers use the newest committed version.  Merging a
batch again is a no-op, and a run that stops between the two writes leaves an
uncommitted folder that is never read, so a rerun resumes cleanly.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.session import path_exists

COMMIT_SCHEMA = "version int, batches array<string>, folder string"


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Per non-null key, its record with the largest ``order_col`` (all columns kept)."""
    others = [c for c in df.columns if c not in (key, order_col)]
    packed = F.struct(F.col(order_col), *[F.col(f"`{c}`") for c in others])
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(key, "_best.*").select(*df.columns)


class LatestStateTable:
    """A stored latest-state table with idempotent, resumable batch merges."""

    def __init__(self, spark: SparkSession, path: str, key: str, order_col: str, schema):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order_col = order_col
        self.schema = schema

    def _commits(self) -> list:
        commit_dir = f"{self.path}/_commits"
        if not path_exists(self.spark, commit_dir):
            return []
        rows = (self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true")
                .json(commit_dir).collect())
        return sorted(rows, key=lambda r: r.version)

    def merged_batches(self) -> set[str]:
        commits = self._commits()
        return set(commits[-1].batches) if commits else set()

    def read(self) -> DataFrame:
        commits = self._commits()
        if not commits:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{commits[-1].folder}")

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Upsert ``batch`` by key; returns False when ``batch_id`` was merged before."""
        return self._merge(batch, {batch_id})

    def _merge(self, rows: DataFrame, batch_ids: set[str]) -> bool:
        """Write one new version that holds ``rows`` and records ``batch_ids``.

        Each attempt writes to a folder of its own, so one that stopped before its
        commit does not stand in the way of the next.
        """
        commits = self._commits()
        done = set(commits[-1].batches) if commits else set()
        if batch_ids <= done:
            return False
        version = (commits[-1].version + 1) if commits else 1
        current = self.read()
        merged = latest_per_key(current.unionByName(rows.select(*current.columns)), self.key,
                                self.order_col)
        folder = f"v{version:08d}-{uuid.uuid4().hex[:12]}"
        merged.write.parquet(f"{self.path}/{folder}")
        record = [(version, sorted(done | batch_ids), folder)]
        (self.spark.createDataFrame(record, COMMIT_SCHEMA)
         .coalesce(1).write.json(f"{self.path}/_commits/{version:08d}"))
        return True

    def merge_all(self, df: DataFrame, batch_col: str, batch_ids: Sequence | None = None) -> DataFrame:
        """Merge all batches of ``df`` that are not merged yet, in one pass.

        The latest record of a key is the same whether batches come one by one or
        together.
        """
        ids = batch_ids
        if ids is None:
            ids = [r[0] for r in df.select(batch_col).distinct().orderBy(batch_col).collect()]
        waiting = {str(b) for b in ids} - self.merged_batches()
        if waiting:
            self._merge(df.where(F.col(batch_col).cast("string").isin(sorted(waiting))), waiting)
        return self.read()
