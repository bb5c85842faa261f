"""Packing documents into training sequences by vector best fit.

Each sequence has room for tokens, for documents and for attention cost (the sum
of squared piece lengths).  Pieces are placed longest first into the open
sequence that every limit allows and that the chosen score prefers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.common import cut_lineage, map_slices, numbered_rows, read_documents
from trendlens.llm.tokens import crc32_of, encoder, vocabulary_path
from trendlens.operators.ranking import positions

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
PACKED_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long"
# Sequences to compare a piece with grow with the group, so groups stay small.
PIECES_PER_GROUP = 20_000
# How much room left in tokens, documents and attention cost counts.
WEIGHTS = (1.0, 1.0, 1.0)
# Pieces move within a range of this many when order counts: fewer keep it closer, but fill sequences less well.
PIECES_PER_RANGE = 1024


def token_pieces(docs: DataFrame, vocabulary: str, max_tokens: int) -> DataFrame:
    """Each document's token ids as pieces of at most ``max_tokens``.

    Only longer documents are cut.  A null or empty text is one piece that holds
    the end id alone.  ``place``, a document's number in the training order, stays.
    """

    def cut(rows: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder(vocabulary).encode(rows.column("text"))
        sizes = np.diff(offsets)
        pieces = -(-sizes // max_tokens)
        text = np.repeat(np.arange(rows.num_rows), pieces)
        piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = piece * max_tokens
        length = np.minimum(max_tokens, sizes[text] - start)
        first = offsets[text] + start
        sums = [crc32_of(ids[a:b]) for a, b in zip(first, first + length)]
        return pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id").take(pa.array(text)),
                pa.array(piece, pa.int32()),
                pa.array(start),
                pa.array(length),
                pa.array(sums, pa.int64()),
                rows.column("place").take(pa.array(text)),
            ],
            names=["doc_id", "piece", "start", "length", "ids_crc32", "place"],
        )

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text", "place"), cut, f"{PIECE_SCHEMA}, place long")


def best_fit(
    lengths: np.ndarray, limits: tuple[int, int, int], weights: tuple[float, float, float], score: str
) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece.

    Open sequences with the same room are kept together, so a piece is compared
    with the distinct rooms and not with every sequence.  ``score`` is ``norm``
    (smallest weighted room left over) or ``dot`` (largest weighted product of
    room and demand).  A piece that no empty sequence could hold is an error.
    """
    if len(lengths) and (lengths.max() > limits[0] or int(lengths.max()) ** 2 > limits[2]):
        raise ValueError(f"a piece of {lengths.max()} tokens exceeds the limits of an empty sequence")
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    full = np.array(limits, np.int64)
    scale = np.sqrt(np.array(weights)) / full
    shortest = int(lengths.min()) if len(lengths) else 0
    rooms = np.zeros((1024, 3), np.int64)
    slot_of: dict[tuple[int, int, int], int] = {}
    free: list[int] = list(range(len(rooms)))
    members: dict[int, list[int]] = {}
    made = 0
    for i in order:
        length = int(lengths[i])
        demand = np.array([length, 1, length * length])
        left = rooms - demand
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            if score == "norm":
                best = fits[np.argmin((np.square(left[fits] * scale)).sum(axis=1))]
            else:
                best = fits[np.argmax((rooms[fits] * scale * demand * scale).sum(axis=1))]
            room, chosen = left[best], members[best].pop()
            if not members[best]:
                del members[best], slot_of[tuple(rooms[best].tolist())]
                rooms[best] = 0
                free.append(int(best))
        else:
            room, chosen, made = full - demand, made, made + 1
        sequence[i], offset[i] = chosen, full[0] - room[0] - length
        if room[0] >= shortest and room[1] > 0 and room[2] >= shortest * shortest:
            key = tuple(room.tolist())
            if key not in slot_of:
                if not free:
                    free.extend(range(len(rooms), 2 * len(rooms)))
                    rooms = np.concatenate([rooms, np.zeros_like(rooms)])
                slot_of[key] = slot = free.pop()
                rooms[slot], members[slot] = room, []
            members[slot_of[key]].append(int(chosen))
    return sequence, offset


def placed(rows: pa.Table, group: int, sequence: np.ndarray, offset: np.ndarray) -> pa.Table:
    """The pieces of one group with their places; sequence numbers lead with the group's."""
    out = rows.select(PIECE_COLUMNS)
    out = out.append_column("sequence_id", pa.array((group << 32) + sequence.astype(np.int64)))
    return out.append_column("offset", pa.array(offset.astype(np.int64)))


def pack(
    pieces: DataFrame,
    max_tokens: int = 4096,
    max_pieces: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = WEIGHTS,
    score: str = "norm",
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces`` by its ``length``.

    Rows are dealt by hash into groups of about ``PIECES_PER_GROUP``, each packed
    on its own; a group leaves at most a few sequences part-filled.  The limits on
    pieces and attention cost are off unless given.
    """
    limits = (max_tokens, max_pieces or max_tokens, max_attention or max_tokens * max_tokens)

    def pack_group(rows: pa.Table) -> pa.Table:
        order = ("doc_id", "piece", "length", "ids_crc32")
        rows = rows.sort_by([(name, "ascending") for name in order])
        sequence, offset = best_fit(rows["length"].to_numpy(), limits, weights, score)
        return placed(rows, rows["pack_group"][0].as_py(), sequence, offset)

    groups = max(1, math.ceil(pieces.count() / PIECES_PER_GROUP))
    # A stated number of partitions keeps small groups from being gathered in one task.
    return (
        pieces.withColumn("pack_group", F.pmod(F.xxhash64(*PIECE_COLUMNS), F.lit(groups)))
        .repartition(groups, "pack_group")
        .groupBy("pack_group")
        .applyInArrow(pack_group, PACKED_SCHEMA)
    )


def pack_in_order(pieces: DataFrame, max_tokens: int = 4096) -> DataFrame:
    """Like ``pack``, but sequences follow the order of ``place``.

    Consecutive ranges of ``PIECES_PER_RANGE`` pieces are packed apart, and the
    sequences of a range are numbered by the mean position of their pieces.
    """
    limits = (max_tokens, max_tokens, max_tokens * max_tokens)

    def pack_range(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        sequence, offset = best_fit(rows["length"].to_numpy(), limits, WEIGHTS, "norm")
        position = rows["position"].to_numpy()
        mean = np.bincount(sequence, position - position[0]) / np.bincount(sequence)
        rank = np.argsort(np.argsort(mean, kind="stable"))
        return placed(rows, rows["pack_range"][0].as_py(), rank[sequence], offset)

    tasks = max(1, math.ceil(pieces.count() / PIECES_PER_GROUP))
    return (
        positions(pieces, ["place", "piece"], "place", rows_per_bucket=PIECES_PER_GROUP)
        .withColumn("pack_range", F.floor(F.col("position") / PIECES_PER_RANGE))
        .repartition(tasks, "pack_range")
        .groupBy("pack_range")
        .applyInArrow(pack_range, PACKED_SCHEMA)
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces placed in sequences of at most 4096 tokens."""
    return pack_documents(read_documents(spark, base_dir), vocabulary_path())


def pack_documents(docs: DataFrame, vocabulary: str, max_tokens: int = 4096) -> DataFrame:
    """Tokenize ``docs`` and pack them; one row per piece with its place."""
    pieces = token_pieces(docs.select("doc_id", "text", F.lit(0).cast("long").alias("place")), vocabulary, max_tokens)
    return pack(cut_lineage(pieces.drop("place")), max_tokens)


def pack_documents_in_order(docs: DataFrame, vocabulary: str, max_tokens: int = 4096) -> DataFrame:
    """Like ``pack_documents``, with sequences in the order in which ``docs`` were written."""
    rows = numbered_rows(docs).select("row.doc_id", "row.text", "place")
    return pack_in_order(cut_lineage(token_pieces(rows, vocabulary, max_tokens)), max_tokens)
