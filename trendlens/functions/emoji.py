"""Emoji matching and replacement against a dictionary table ``(emoji, name)``.

Matching is by substring: a dictionary sequence matches a text when its code
points occur consecutively, so ``👍🏽`` matches both ``👍`` and ``👍🏽``.  To
avoid testing every row against every entry, each text is reduced to its
distinct non-ASCII code points, which are equi-joined (broadcast, size
checked) with the first non-ASCII code point of each entry; only those few
candidates are confirmed with ``instr``.

Replacement scans left to right and, where several entries start, takes the
longest.  It runs as one regular expression per row built from that row's
candidates only, longest first, which Java's regex engine tries in order at
each position; the matched pieces are mapped to `` name `` and joined again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.operators.joins import bounded_broadcast

NON_ASCII = r"[^\x00-\x7F]"


def dictionary_anchors(dictionary: DataFrame) -> DataFrame:
    """(anchor, emoji, name): each entry keyed by its first non-ASCII code point."""
    return dictionary.select(
        F.regexp_extract("emoji", NON_ASCII, 0).alias("anchor"), "emoji", "name"
    ).where(F.col("anchor") != "")


def find_emoji(df: DataFrame, key_cols: Sequence[str], text_col: str, dictionary: DataFrame) -> DataFrame:
    """(keys..., emoji, name) for every dictionary entry occurring in ``text_col``."""
    keys = [F.col(k) for k in key_cols]
    anchors = F.array_distinct(F.regexp_extract_all(F.col(text_col), F.lit(NON_ASCII), 0))
    cands = df.where(F.col(text_col).isNotNull()).select(
        *keys, F.col(text_col).alias("_text"), F.explode(anchors).alias("anchor")
    )
    lookup = bounded_broadcast(dictionary_anchors(dictionary))
    hits = cands.join(lookup, "anchor").where(F.instr(F.col("_text"), F.col("emoji")) > 0)
    return hits.select(*key_cols, "emoji", "name")


def _replacement_pattern(cands: Column) -> Column:
    ordered = F.array_sort(
        cands,
        lambda a, b: F.when(F.length(a["emoji"]) > F.length(b["emoji"]), -1)
        .when(F.length(a["emoji"]) < F.length(b["emoji"]), 1)
        .when(a["emoji"] < b["emoji"], -1)
        .when(a["emoji"] > b["emoji"], 1)
        .otherwise(0),
    )
    alternation = F.array_join(F.transform(ordered, lambda c: F.concat(F.lit(r"\Q"), c["emoji"], F.lit(r"\E"))), "|")
    return F.concat(F.lit("(?s)"), alternation, F.lit("|(?:(?!"), alternation, F.lit(").)++"))


def replace_with_names(text: Column, cands: Column) -> Column:
    """``text`` with each candidate emoji (longest first) replaced by `` name ``."""
    pieces = F.regexp_extract_all(text, _replacement_pattern(cands), 0)
    names = F.map_from_entries(F.transform(cands, lambda c: F.struct(c["emoji"], c["name"])))
    swapped = F.transform(
        pieces, lambda p: F.coalesce(F.concat(F.lit(" "), F.try_element_at(names, p), F.lit(" ")), p)
    )
    return F.when(cands.isNull() | (F.size(cands) == 0), text).otherwise(F.array_join(swapped, ""))


def demojize(df: DataFrame, key_cols: Sequence[str], text_col: str, dictionary: DataFrame,
             out_col: str) -> DataFrame:
    """Add ``out_col``: ``text_col`` with dictionary emoji replaced by their names.

    ``key_cols`` must identify rows.  Null stays null; unknown emoji stay.
    """
    found = find_emoji(df, key_cols, text_col, dictionary)
    per_row = found.groupBy(*key_cols).agg(F.collect_list(F.struct("emoji", "name")).alias("_cands"))
    joined = df.join(per_row, list(key_cols), "left")
    return joined.withColumn(out_col, replace_with_names(F.col(text_col), F.col("_cands"))).drop("_cands")
