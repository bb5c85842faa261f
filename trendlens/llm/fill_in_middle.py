"""Fill-in-the-middle: moving the middle of a document behind its end.

A cut falls between words, so finding it needs the number of words before every
place of a text.  Texts are cut into chunks where a rolling hash of their bytes says
so, which makes shared passages give the same chunks wherever they stand.  A chunk's
word count and what it starts and ends with are worked out once and kept with its
bytes; a document's counts are combined from those of its chunks, and only the two
chunks that hold its cuts are looked at again.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.common import map_slices, read_documents, utf8_buffer

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SENTINELS = tuple(s.encode() for s in (PREFIX, SUFFIX, MIDDLE))
SEED = 42
# Of 100 documents, so many change, and of 100 changed ones so many start with the suffix.
CHANGED, SUFFIX_FIRST = 50, 80

# A chunk ends where the top bits of the hash of the 32 bytes before are zero: about every 1024 bytes.
WINDOW, CHUNK_BITS = 32, 10
CACHE_BYTES = 32 << 20
SPACES = b" \t\n\v\f\r"
# Each byte as white space (s) or part of a word (w), and the bytes that start no character.
BYTE_CLASS = bytes(ord("s") if b in SPACES else ord("w") for b in range(256))
CONTINUATION = bytes(range(0x80, 0xC0))


class Summary(NamedTuple):
    """What other chunks need to know of a chunk: its edges, word ends and characters."""

    starts_with_space: bool
    ends_with_space: bool
    word_ends: int
    characters: int


def summarise(chunk: bytes) -> Summary:
    """``word_ends`` counts white space that follows a word within the chunk."""
    classes = chunk.translate(BYTE_CLASS)
    return Summary(
        classes.startswith(b"s"), classes.endswith(b"s"), classes.count(b"ws"), len(chunk.translate(None, CONTINUATION))
    )


class ChunkCache:
    """Summaries of chunks by their bytes, so only equal content shares one.

    Beyond ``limit`` bytes it starts anew, which costs time but changes no result.
    """

    def __init__(self, limit: int = CACHE_BYTES):
        self.limit, self.held = limit, 0
        self.known: dict[bytes, Summary] = {}

    def summary(self, chunk: bytes) -> Summary:
        found = self.known.get(chunk)
        if found is None:
            found = summarise(chunk)
            if self.held + len(chunk) > self.limit:
                self.known, self.held = {}, 0
            self.known[chunk] = found
            self.held += len(chunk)
        return found


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of all chunks of the texts that ``offsets`` cut ``data`` into.

    A text's first ``WINDOW`` bytes hold no end, so its chunks do not depend on the text before.
    Of neighbouring ends only the first counts; equal bytes in a row would give one each.
    """
    table = np.random.default_rng(SEED).integers(0, 1 << 32, 256, dtype=np.uint32)
    value, width = table[data], 1
    while width < WINDOW:
        value[width:] = value[width:] + (value[:-width] << np.uint32(width))
        width *= 2
    ends = value >> np.uint32(32 - CHUNK_BITS) == 0
    ends[1:] &= ~ends[:-1]
    ends = np.flatnonzero(ends) + 1
    ends = ends[ends - offsets[np.searchsorted(offsets, ends, side="left") - 1] > WINDOW]
    filled = offsets[1:][np.diff(offsets) > 0]
    return np.union1d(ends, filled)


def cut_place(chunks: list[tuple[int, int, Summary]], data: bytes, unit: int, units: int) -> tuple[int, int]:
    """Byte and character where the first ``unit`` of a text's ``units`` words end.

    ``chunks`` holds start, end and summary of the text's chunks in order.
    """
    if not unit or not chunks:
        return (chunks[0][0] if chunks else 0), 0
    characters, ends, in_word = 0, 0, False
    for start, end, summary in chunks:
        if in_word and summary.starts_with_space:
            ends += 1
            if ends == unit:
                return start, characters
        if unit < units and ends + summary.word_ends >= unit:
            classes = np.frombuffer(data[start:end].translate(BYTE_CLASS), np.uint8)
            places = np.flatnonzero((classes[1:] == ord("s")) & (classes[:-1] == ord("w"))) + 1
            at = start + int(places[unit - ends - 1])
            return at, characters + len(data[start:at].translate(None, CONTINUATION))
        ends += summary.word_ends
        characters += summary.characters
        in_word = not summary.ends_with_space
    return chunks[-1][1], characters


def drawn_numbers(doc_id: int | None) -> tuple[int, int, int, int]:
    """Four numbers that depend on the id alone; a null id counts as an empty one."""
    text = f"{SEED}:{'' if doc_id is None else doc_id}"
    return struct.unpack(">4I", hashlib.sha256(text.encode()).digest()[:16])


def rearranged(doc_ids: list[int | None], texts: pa.Array, cache: ChunkCache) -> Iterator[tuple]:
    """(words, form, characters of prefix and of middle, output) of every text."""
    data, offsets = utf8_buffer(texts)
    ends = chunk_ends(data, offsets)
    data, borders, at = data.tobytes(), ends.tolist(), 0
    for doc_id, start, stop in zip(doc_ids, offsets[:-1].tolist(), offsets[1:].tolist()):
        chunks, begin, units, in_word = [], start, 1 if stop > start else 0, False
        while begin < stop:
            end = borders[at]
            summary = cache.summary(data[begin:end])
            units += summary.word_ends + (in_word and summary.starts_with_space)
            chunks.append((begin, end, summary))
            begin, at, in_word = end, at + 1, not summary.ends_with_space
        text = data[start:stop]
        first, second, change, order = drawn_numbers(doc_id)
        if not text or change % 100 >= CHANGED or any(s in text for s in SENTINELS):
            yield units, "plain", None, None, text
            continue
        low, high = sorted((first % (units + 1), second % (units + 1)))
        low_at, low_characters = cut_place(chunks, data, low, units)
        high_at, high_characters = cut_place(chunks, data, high, units)
        prefix, middle, suffix = data[start:low_at], data[low_at:high_at], data[high_at:stop]
        before, behind, last = SENTINELS
        if order % 100 < SUFFIX_FIRST:
            form, output = "spm", b"".join((behind, suffix, before, prefix, last, middle))
        else:
            form, output = "psm", b"".join((before, prefix, behind, suffix, last, middle))
        yield units, form, low_characters, high_characters - low_characters, output


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its text rearranged for infilling.

    Returns doc_id, n (words, each with the white space before it; white space at the end
    is one more), form, prefix_chars, middle_chars (null if plain) and output.  ``form`` is
    ``plain`` (unchanged), ``psm`` (prefix, suffix, middle) or ``spm`` (suffix first).  The choice
    and the two cuts depend on the id alone, so reruns agree.  Null and empty texts and
    those that hold a sentinel stay plain; repeated rows give equal rows.
    """
    cache = ChunkCache()

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        made = list(rearranged(rows.column("doc_id").to_pylist(), rows.column("text"), cache))
        n, form, prefix, middle, output = zip(*made)
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
             pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
            names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
        )

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), work, schema)


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""

    def part(start: str, *stops: str) -> Column:
        rest = F.split_part(output, F.lit(start), F.lit(2))
        for stop in stops:
            rest = F.split_part(rest, F.lit(stop), F.lit(1))
        return rest

    changed = F.concat(part(PREFIX, SUFFIX, MIDDLE), part(MIDDLE), part(SUFFIX, PREFIX, MIDDLE))
    return F.when(form == "plain", output).otherwise(changed)


def infilling_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rearrange all documents, and describe the outputs and the texts restored from them."""
    made = fill_in_middle(read_documents(spark, base_dir))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
