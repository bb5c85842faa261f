"""Removing byte strings that occur more than once, by induced suffix sorting.

Only sampled suffixes are sorted: those at anchors, places that equal strings
choose alike.  Spark's external sort, which spills to disk, brings the suffixes of
each anchor in order, and common-prefix lengths are read off neighbours.  The order
of all strings that start before an anchor is then induced from it, one byte to the
left at a time, carrying the equality of their left and right parts.

Strings whose whole surroundings recur need no sorting: a count of equal
surroundings settles them.  That leaves a few suffixes in a hundred of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trendlens.llm.common import map_slices, read_documents, utf8_buffer
from trendlens.operators.joins import bounded_broadcast
from trendlens.session import stored

LENGTH = 200
ANCHOR = 64
SPAN = LENGTH - ANCHOR + 1
# Suffixes sorted at once, and the most that one anchor may gather in a task.
SUFFIXES_AT_ONCE = 20_000
# A table of shared anchors is sent to every executor up to this many rows, about 20 MB.
MOST_SENT = 200_000
GROUP_LIMIT = 60_000
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``ANCHOR`` bytes from each position, by doubling."""
    value = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    value ^= value >> np.uint64(32)
    width, base = 1, HASH_BASE
    while width < ANCHOR:
        value = value[:-width] * base + value[width:]
        width, base = 2 * width, base * base
    value ^= value >> np.uint64(31)
    return value * HASH_BASE


def sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    """Minimum of each run of ``span`` values, by doubling."""
    width, low = 1, values
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = span - width
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor.

    Every string of ``LENGTH`` bytes has one anchor: the last of its smallest
    ``ANCHOR``-byte hashes.  Returns text, first start, last start, anchor position
    and anchor hash of each run.
    """
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),)
    hashes = anchor_hashes(data)
    places = np.arange(len(hashes), dtype=np.uint64)
    order = (hashes & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - places)
    anchor = (np.uint64(0xFFFFFFFF) - (sliding_minimum(order, SPAN) & np.uint64(0xFFFFFFFF))).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int8)
    long = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    valid = np.cumsum(inside[: len(anchor)]) > 0
    starts = np.flatnonzero(valid)
    own = anchor[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (own[1:] != own[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(new)
    first, last = starts[at], starts[np.append(at[1:], len(starts)) - 1]
    text = np.searchsorted(offsets, first, side="right") - 1
    return text, first, last, own[at], hashes[own[at]]


def text_segments(texts: DataFrame) -> DataFrame:
    """One row per run of string starts with the hash of its anchor and of its surroundings."""

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8_buffer(rows.column("text"))
        text, first, last, place, anchor = segments(data, offsets)
        raw = memoryview(data)
        digest = xxhash.xxh64_intdigest
        around = [digest(raw[a:b]) for a, b in zip(first.tolist(), (last + LENGTH).tolist())]
        begin = offsets[text]
        return pa.RecordBatch.from_arrays(
            [
                rows.column("key").take(pa.array(text)),
                pa.array((first - begin).astype(np.int32)),
                pa.array((last - begin).astype(np.int32)),
                pa.array((place - begin).astype(np.int32)),
                pa.array(anchor.view(np.int64)),
                pa.array(np.array(around, np.uint64).view(np.int64)),
            ],
            names=["key", "first", "last", "place", "anchor", "around"],
        )

    return map_slices(texts, work, "key long, first int, last int, place int, anchor long, around long")


def induced_repeats(
    group: np.ndarray, right: np.ndarray, left: np.ndarray, nearest: np.ndarray, farthest: np.ndarray
) -> np.ndarray:
    """Which strings recur, by row and distance of their start from the anchor.

    Rows are the sorted suffixes at the anchors of each ``group``: ``right`` holds
    their bytes, ``left`` the bytes before them, the nearest first.  A row's own
    strings start ``nearest`` to ``farthest`` bytes before its anchor.
    """
    n = len(group)
    repeated = np.zeros((n, SPAN), bool)
    differs = right[1:] != right[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), LENGTH)
    common[group[1:] != group[:-1]] = 0
    common = np.concatenate([[0], common])
    rows, same_left = np.arange(n), np.unique(group, return_inverse=True)[1].astype(np.int64)
    for distance in range(SPAN):
        if distance:
            same_left = same_left * 256 + left[rows, distance - 1]
        _, same_left, count = np.unique(same_left, return_inverse=True, return_counts=True)
        open_rows = (count[same_left] > 1) & (farthest[rows] >= distance)
        rows, same_left = rows[open_rows], same_left[open_rows]
        if not len(rows):
            break
        own = nearest[rows] <= distance
        same_right = np.cumsum(common < LENGTH - distance)[rows[own]]
        _, string, count = np.unique(same_left[own] * (n + 1) + same_right, return_inverse=True, return_counts=True)
        repeated[rows[own], distance] = count[string] > 1
    return repeated


def byte_matrix(values: pa.Array, width: int, backwards: bool = False) -> np.ndarray:
    """Binary values as rows of ``width`` bytes, filled up with zeros."""
    data, offsets = utf8_buffer(values)
    sizes = np.diff(offsets)
    at = np.arange(width)
    place = offsets[1:, None] - 1 - at if backwards else offsets[:-1, None] + at
    out = np.append(data, np.uint8(0))[np.where(at < sizes[:, None], place, len(data))]
    return out


def repeated_ranges(rows: pa.Table) -> pa.RecordBatch:
    """Ranges of recurring string starts among sorted suffixes of whole groups."""
    rows = rows.combine_chunks()
    column = {name: rows.column(name).chunk(0) for name in rows.column_names}
    first, last, place = (column[c].to_numpy().astype(np.int64) for c in ("first", "last", "place"))
    found = induced_repeats(
        column["anchor"].to_numpy(), byte_matrix(column["right"], LENGTH), byte_matrix(column["left"], SPAN, True),
        place - last, place - first,
    )
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, near = np.nonzero(edges == 1)
    _, far = np.nonzero(edges == -1)
    return pa.RecordBatch.from_arrays(
        [
            column["key"].take(pa.array(row)),
            pa.array((place[row] - far + 1).astype(np.int32)),
            pa.array((place[row] - near).astype(np.int32)),
            pa.nulls(len(row), pa.binary()),
        ],
        names=["key", "first", "last", "string"],
    )


def single_strings(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """A 128-bit digest of every string of ``rows``, for anchors too frequent to sort in a task."""
    for part in rows.to_batches(max_chunksize=5000):
        keys, starts, digests = [], [], []
        for row in part.to_pylist():
            whole, begin = row["left"] + row["right"], row["first"]
            for start in range(begin, row["last"] + 1):
                keys.append(row["key"])
                starts.append(start)
                digests.append(xxhash.xxh3_128_digest(whole[start - begin : start - begin + LENGTH]))
        starts = pa.array(starts, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), starts, starts, pa.array(digests, pa.binary())],
            names=["key", "first", "last", "string"],
        )


def induce(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Sort out the suffixes of each anchor, which arrive in order.

    An anchor with over ``limit`` suffixes in hand sends out its single strings instead.
    """
    kept: pa.Table | None = None
    frequent = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([kept, rows]) if kept is not None else rows
        anchor = rows.column("anchor").to_numpy()
        if frequent is not None:
            more = int(np.searchsorted(anchor, frequent, side="right"))
            yield from single_strings(rows.slice(0, more))
            rows, anchor = rows.slice(more), anchor[more:]
            if not len(anchor):
                kept = None
                continue
            frequent = None
        cut = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
        if cut >= SUFFIXES_AT_ONCE:
            yield repeated_ranges(rows.slice(0, cut))
            rows = rows.slice(cut)
        elif len(anchor) - cut > limit:
            if cut:
                yield repeated_ranges(rows.slice(0, cut))
            frequent = anchor[-1]
            yield from single_strings(rows.slice(cut))
            rows = rows.slice(len(anchor))
        kept = rows if rows.num_rows else None
    if kept is not None:
        yield repeated_ranges(kept)


def repeated_strings(texts: DataFrame) -> DataFrame:
    """Ranges (key, first, last) of starts of strings that occur more than once in ``texts`` (key, text)."""
    found = text_segments(texts)
    # Most anchors occur once.  The others' segments are counted by anchor and surroundings, with equal
    # ones combined inside each task, so no task gathers all segments of a common anchor.
    anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high"))
    anchors = stored(anchors.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")), "shared-anchors")
    shared = stored(found.join(bounded_broadcast(anchors, MOST_SENT), "anchor"), "shared-segments")
    # Any one segment stands for those that equal it.
    place = ("key", "first", "last", "place")
    alike = shared.groupBy("anchor", "around", "mixed").agg(F.count("*").alias("same"), *[F.first(c).alias(c) for c in place])
    alike = stored(alike, "segment-kinds")
    repeated = bounded_broadcast(alike.where("same > 1").select("anchor", "around"), MOST_SENT)
    again = shared.join(repeated, ["anchor", "around"], "left_semi")
    sorted_out = alike.where("mixed").select("anchor", *place)

    body = F.col("text").cast("binary")
    suffixes = (
        sorted_out.join(texts, "key")
        .select(
            "key", "first", "last", "place", "anchor",
            F.substring(body, F.col("place") + 1, F.col("last") + LENGTH - F.col("place")).alias("right"),
            F.substring(body, F.col("first") + 1, F.col("place") - F.col("first")).alias("left"),
        )
        .distinct()
        .repartition("anchor")
        .sortWithinPartitions("anchor", "right")
    )
    limit = GROUP_LIMIT
    induced = suffixes.mapInArrow(lambda batches: induce(batches, limit), "key long, first int, last int, string binary")
    induced = stored(induced, "repeated-strings")
    single = induced.where("string is not null").withColumn("n", F.count("*").over(W.partitionBy("string")))
    columns = ["key", "first", "last"]
    return (
        again.select(*columns)
        .union(induced.where("string is null").select(*columns))
        .union(single.where("n > 1").select(*columns))
    )


def remove_repeats(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Cut every byte that a string of ``LENGTH`` bytes covers which also starts elsewhere.

    Returns the ``keep`` columns, n_bytes, n_removed, n_spans (runs removed) and
    kept, the bytes that stay.  Every copy goes, the first too.  Strings never span
    two texts, and all are judged on the input.  A null text is empty; a repeated
    row counts as a second text.
    """
    texts = docs.select(F.struct(*keep).alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("row", "text", F.xxhash64("doc_id", "text").alias("key"))
    ranges = repeated_strings(texts.select("key", "text")).groupBy("key").agg(
        F.collect_list("first").alias("first"), F.collect_list("last").alias("last")
    )

    def cut(rows: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8_buffer(rows.column("text"))
        change = np.zeros(len(data) + 1, np.int32)
        for name, sign, more in (("first", 1, 0), ("last", -1, LENGTH)):
            lists = rows.column(name)
            text = np.repeat(np.arange(rows.num_rows), np.diff(lists.offsets.to_numpy()))
            np.add.at(change, offsets[text] + lists.flatten().to_numpy() + more, sign)
        gone = np.cumsum(change[:-1]) > 0
        before = np.concatenate([[False], gone[:-1]]) if len(gone) else gone
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        totals = np.concatenate([[0], np.cumsum(gone)]), np.concatenate([[0], np.cumsum(gone & ~before)])
        removed, spans = (t[offsets[1:]] - t[offsets[:-1]] for t in totals)
        kept = pa.Array.from_buffers(
            pa.binary(), rows.num_rows,
            [None, pa.py_buffer((offsets - totals[0][offsets]).astype(np.int32)), pa.py_buffer(data[~gone])],
        )
        return pa.RecordBatch.from_arrays(
            [rows.column("row"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(spans), kept],
            names=["row", "n_bytes", "n_removed", "n_spans", "kept"],
        )

    none = F.array().cast("array<int>")
    marked = texts.join(ranges, "key", "left").select(
        "row", "text", F.coalesce("first", none).alias("first"), F.coalesce("last", none).alias("last")
    )
    kind = texts.schema["row"].dataType.simpleString()
    cut_texts = map_slices(marked, cut, f"row {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut_texts.select("row.*", "n_bytes", "n_removed", "n_spans", "kept")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with recurring strings cut from ``text``; a character cut in part goes whole."""
    columns = docs.columns
    cut = remove_repeats(docs.select(F.struct(*columns).alias("document"), "doc_id", "text"), ("document",))
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, rest).otherwise(F.col("document.text"))
    return cut.withColumn("document", F.col("document").withField("text", text)).select("document.*")


def deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses to strings that recur anywhere, and a digest of the rest."""
    cut = remove_repeats(read_documents(spark, base_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
