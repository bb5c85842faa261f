"""Stored tables that micro-batches write into exactly once.

Structured Streaming replays a micro-batch after a failure or a restart, so a
``foreachBatch`` sink must make a second write of the same batch harmless.

``BatchAppendTable`` writes every batch into a folder of its own and then
records a small commit naming that folder.  Readers see only committed
folders, a batch whose commit exists is skipped on replay, and a write that
died before its commit is never read, so no row is lost or repeated.

``KeyedStateTable`` holds one row per key and merges changed keys from each
batch into a new version; readers use the newest committed version, and a
batch already merged is skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.session import path_exists

BATCH_COMMIT_SCHEMA = "batch_id bigint, folder string"
VERSION_COMMIT_SCHEMA = "version bigint, batch_id bigint, folder string"


def _read_commits(spark: SparkSession, commit_dir: str, schema: str) -> list:
    if not path_exists(spark, commit_dir):
        return []
    return spark.read.schema(schema).option("recursiveFileLookup", "true").json(commit_dir).collect()


def _write_commit(spark: SparkSession, commit_dir: str, name: str, record: tuple, schema: str) -> None:
    (spark.createDataFrame([record], schema).coalesce(1)
     .write.json(f"{commit_dir}/{name}-{uuid.uuid4().hex[:12]}"))


class BatchAppendTable:
    """Append-only table with one committed folder per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    @property
    def _commit_dir(self) -> str:
        return f"{self.path}/_commits"

    def committed(self) -> dict[int, str]:
        """batch_id -> folder; the first commit of a batch wins."""
        out: dict[int, str] = {}
        for r in sorted(_read_commits(self.spark, self._commit_dir, BATCH_COMMIT_SCHEMA),
                        key=lambda r: (r.batch_id, r.folder)):
            out.setdefault(int(r.batch_id), r.folder)
        return out

    def append(self, df: DataFrame, batch_id: int, committed: dict[int, str] | None = None) -> bool:
        """Write ``df`` as batch ``batch_id``; False when that batch is already committed.

        ``committed`` may pass in a commit listing the caller has just read.
        """
        if int(batch_id) in (self.committed() if committed is None else committed):
            return False
        folder = f"{self.path}/data/batch-{int(batch_id):012d}-{uuid.uuid4().hex[:12]}"
        df.select(*self.schema.fieldNames()).write.parquet(folder)
        _write_commit(self.spark, self._commit_dir, f"{int(batch_id):012d}",
                      (int(batch_id), folder), BATCH_COMMIT_SCHEMA)
        return True

    def read(self, committed: dict[int, str] | None = None) -> DataFrame:
        folders = list((self.committed() if committed is None else committed).values())
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)


class KeyedStateTable:
    """One row per key; each batch's changed keys replace their rows in a new version."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    @property
    def _commit_dir(self) -> str:
        return f"{self.path}/_commits"

    def _latest(self):
        commits = _read_commits(self.spark, self._commit_dir, VERSION_COMMIT_SCHEMA)
        return max(commits, key=lambda r: (r.version, r.folder)) if commits else None

    def last_batch(self) -> int:
        latest = self._latest()
        return int(latest.batch_id) if latest else -1

    def read(self) -> DataFrame:
        latest = self._latest()
        if latest is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(latest.folder)

    def merge(self, changed: DataFrame, batch_id: int) -> bool:
        """Replace the rows of the keys in ``changed``; False when the batch was merged before.

        Batches arrive in increasing id order, so a batch at or below the
        last merged one is a replay.
        """
        latest = self._latest()
        if latest is not None and int(batch_id) <= int(latest.batch_id):
            return False
        changed = changed.select(*self.schema.fieldNames())
        kept = self.read().join(changed.select(*self.keys), self.keys, "left_anti")
        version = int(latest.version) + 1 if latest else 1
        folder = f"{self.path}/v{version:08d}-{uuid.uuid4().hex[:12]}"
        kept.unionByName(changed).write.parquet(folder)
        _write_commit(self.spark, self._commit_dir, f"{version:08d}",
                      (version, int(batch_id), folder), VERSION_COMMIT_SCHEMA)
        return True


def null_safe_key(cols: Sequence[str]) -> F.Column:
    """A 256-bit digest of the listed columns that is equal exactly when all of them are.

    Nulls compare equal: a null field is encoded by its absence from the JSON
    text, which names every present field.
    """
    # By default to_json keeps only milliseconds of a timestamp.
    exact = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]), exact), 256)
