"""Label codes: each value's 0-based position among its column's sorted values.

``fit_codes`` learns a long table ``(column_name, value, code)``; that table is
what a model keeps to encode new rows.  Text sorts in code-point order (Spark
compares UTF-8 bytes, which orders code points), numbers as numbers.  Codes are
exact positions from :func:`trendlens.operators.ranking.positions`, so a
column with many distinct values is still numbered without one big task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.operators.joins import bounded_broadcast
from trendlens.operators.ranking import positions
from trendlens.session import stored

VALUES_IN_EXPRESSION = 50


def text_sort_number(col: Column) -> Column:
    """A bigint that never decreases along the code-point order of ``col``.

    It is the first seven UTF-8 bytes read as a big-endian number, padded on
    the right, which is enough to cut a sorted text column into ranges.
    """
    hexed = F.substring(F.hex(F.encode(col, "UTF-8")), 1, 14)
    return F.conv(F.rpad(hexed, 14, "0"), 16, 10).cast("bigint")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def fit_codes(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Learn the value-to-code table of ``columns`` (default: every text column), stored for reuse.

    The distinct values of all columns come from one pass over ``df`` and are numbered together.
    """
    cols = list(columns) if columns is not None else string_columns(df)
    texts = [c for c in cols if isinstance(df.schema[c].dataType, T.StringType)]
    whole = [c for c in cols if isinstance(df.schema[c].dataType, T.IntegralType)]
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in cols]
    values = df.select(F.inline(F.array(*pairs))).where(F.col("value").isNotNull()).distinct()
    is_text = F.col("column_name").isin(texts)
    number = F.when(is_text, text_sort_number(F.col("value")).cast("double")).otherwise(F.col("value").try_cast("double"))
    # Whole numbers beyond 2^53 can share a double, so they are compared as they are, too.
    exact = F.when(F.col("column_name").isin(whole), F.col("value").try_cast("bigint"))
    values = stored(values.withColumn("_number", number).withColumn("_whole", exact), "label-values")
    ranked = positions(values, ["_number", "_whole", "value"], "_number", part_cols=["column_name"], out_col="code")
    return stored(ranked.select("column_name", "value", "code"), "label-codes")


def apply_codes(df: DataFrame, codes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace each coded column by its code; null and unseen values become null.

    Columns keep their place in the table.  Columns with few values are looked up within the
    expression; each other one takes a join, broadcast when its size allows.
    """
    # Codes count up from 0, so the first of them tell which columns have more values.
    known: dict[str, list[Column]] = {}
    for r in codes.where(F.col("code") <= VALUES_IN_EXPRESSION).collect():
        known.setdefault(r.column_name, []).extend((F.lit(r.value), F.lit(r.code)))
    cols = [c for c in (columns or df.columns) if c in known]
    few = [c for c in cols if len(known[c]) <= 2 * VALUES_IN_EXPRESSION]
    out = df.withColumns({c: F.create_map(*known[c])[F.col(f"`{c}`").cast("string")] for c in few})
    for c in cols:
        if c in few:
            continue
        one = codes.where(F.col("column_name") == c).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
        out = out.join(bounded_broadcast(one), F.col(f"`{c}`").cast("string") == F.col("_value"), "left")
        out = out.withColumn(c, F.col("_code")).drop("_value", "_code")
    return out.select(*df.columns)
