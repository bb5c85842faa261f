"""Token ids of documents in Parquet files that allow selective reads.

Files hold one row per document in ascending ``doc_id`` order: the ids as a list
column, beside small columns with each document's place.  Ids are dictionary- or
delta-encoded; row groups and pages have a set size, so a reader of a few
documents or of the small columns touches only their pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trendlens.llm.common import read_documents, text_slices
from trendlens.llm.tokens import crc32_of, encoder, vocabulary_path
from trendlens.session import new_folder

FILE_SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    encoding: str = "dictionary",
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Encode every ``text`` of ``docs`` and write the ids under ``path``.

    A null or empty text gives the end id alone.  Rows with a null ``doc_id``
    come first; equal ids are ordered by text.  Other columns are ignored.
    ``encoding`` is ``dictionary`` or ``delta``.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"unknown encoding: {encoding}")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        for rows in text_slices(batches):
            ids, offsets = encoder(vocabulary).encode(rows.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(np.full(rows.num_rows, part, np.int32)),
                    pa.array(done + offsets[:-1]),
                    pa.array(np.diff(offsets)),
                    lists,
                ],
                names=["doc_id", "part", "start_in_part", "n_tokens", "ids"],
            )
            done += int(offsets[-1])

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, FILE_SCHEMA)
        .write.option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
        .option("parquet.writer.version", "v1" if encoding == "dictionary" else "v2")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written documents with ``start``, the number of ids before each.

    A filter on ``doc_id`` or a choice of columns reaches the scan.
    """
    stored = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row per written part, so the running total covers a short table.
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return stored.join(parts, "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace the ids by the crc32 of their little-endian 32-bit form."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lists = rows.column("ids")
            ids, at = lists.values.to_numpy(), lists.offsets.to_numpy()
            sums = [crc32_of(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
            columns = [rows.column(name) for name in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    return tokens.mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token files of all documents and describe each document as read back."""
    path = new_folder(spark, "token-files")
    write_token_files(read_documents(spark, base_dir), path, vocabulary_path())
    return with_checksum(read_token_files(spark, path))
