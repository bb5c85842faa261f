"""Helpers shared by the text operators: Arrow slices, word codes, lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trendlens.operators.joins import bounded_broadcast
from trendlens.session import shared_root

SLICE_BYTES = 4 << 20
# ASCII punctuation that is trimmed from the ends of a word before it is counted.
EDGE_PUNCTUATION = ".,;:!?\"'()[]{}*#$%&|<>-_/"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and continue from there."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def numbered_rows(docs: DataFrame) -> DataFrame:
    """``row`` (the whole row) and ``place``, a unique number that rises in the order of writing.

    Rows read from files are numbered by file name and row index, so tasks may read
    them in any order.  Other rows are written first, to keep their numbers.
    """
    whole = F.struct(*docs.columns).alias("row")
    try:
        rows = docs.select(whole, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    except AnalysisException:
        return cut_lineage(docs.select(whole)).withColumn("place", F.monotonically_increasing_id())
    # File numbers are padded to five digits only; longer names hold later ones.
    by_name = W.orderBy(F.length("file"), "file")
    files = rows.select("file").distinct().select("file", (F.row_number().over(by_name) - 1).cast("long").alias("number"))
    return rows.join(bounded_broadcast(files), "file").select("row", (F.shiftleft("number", 40) + F.col("at")).alias("place"))


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a stable fold number."""
    return F.crc32(F.col(column).cast("string")) % modulus


def labelled_sample(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled ids (doc_id, label), chosen by a hash of the id.

    The bound makes the result safe to broadcast, so texts are never shuffled
    to meet their labels.
    """
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds about ``SLICE_BYTES`` of text.

    Null texts become empty.  A single longer text stays whole in its own slice.
    """
    for batch in batches:
        at = batch.schema.get_field_index(column)
        batch = batch.set_column(at, column, pc.fill_null(batch.column(at), ""))
        sizes = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a null-free string array and the n + 1 offsets of its texts."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words between ASCII white space, dictionary-coded, with n + 1 offsets.

    Empty strings that the split leaves at the edges of a text are dropped.
    """
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    filled = pc.greater(pc.binary_length(words), 0)
    keep = filled.to_numpy(zero_copy_only=False)
    if not keep.all():
        offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
        words = words.filter(filled)
    return words.dictionary_encode(), offsets


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each lower-cased, edge-trimmed word, and the texts' offsets."""
    words, offsets = split_words(texts)
    plain = pc.utf8_trim(pc.utf8_lower(words.dictionary), EDGE_PUNCTUATION)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(map(digest, plain.to_numpy(zero_copy_only=False)), np.uint64, len(plain)).view(np.int64)
    codes = words.indices.to_numpy()
    return hashes[codes] if len(codes) else np.zeros(0, np.int64), offsets


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's range; empty ranges give 0."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def map_slices(
    df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str
) -> DataFrame:
    """Apply ``work`` to bounded Arrow slices of ``df``, which has a ``text`` column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            out = work(part)
            if out is not None:
                yield out

    return df.mapInArrow(run, schema)
