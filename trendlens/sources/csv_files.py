"""CSV sources: typed reads, raw export ingest with quarantine.

``read_csv_inferred`` reads every field as text (quoted fields may span
lines), turns the usual missing-value tokens into null, and only then infers
each column's type in one aggregation over the data: integers become bigint,
other numbers double, the rest string.  Inference after nulling is what keeps
a column holding ``NA`` numeric.

``parse_exports`` takes raw CSV files held one per row (``export_id``,
``content``).  Splitting a file into records must follow quotes from the start
of the file, so each file is split by Python's ``csv`` module inside
``mapInPandas`` (one file per row, many files per task); typing and validation
are Spark expressions.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.session import path_exists

# Field texts read as missing values.
NULL_TOKENS = ("", "NA", "N/A", "null", "NaN", "n/a")
# Records of a raw export that a task holds at a time.
RECORDS_AT_ONCE = 10_000
# A headed CSV without the exports' lower-case variant: there "n/a" is a value.
TABLE_NULL_TOKENS = ("", "NA", "N/A", "null", "NaN")

INTEGER_RE = r"^[+-]?[0-9]+$"
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

EXPORT_FIELDS = (
    "video_id", "trending_time", "title", "channel_name", "publish_time", "tags", "view", "like",
    "dislike", "comment_count", "category_id", "description",
)
EXPORT_TIMESTAMPS = ("trending_time", "publish_time")
EXPORT_INTEGERS = ("view", "like", "dislike", "comment_count", "category_id")
EXPORT_OUTPUT = (
    "export_id", "record_no", "video_id", "trending_time", "title", "channel_name", "publish_time", "tags",
    "view", "like", "dislike", "comment_count", "category_id", "description",
)


def null_tokens(col: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Every field as text, exactly as written; quoted fields may hold line breaks."""
    return (
        spark.read.option("header", "true").option("multiLine", str(multi_line).lower())
        .option("escape", '"').option("quote", '"').option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each text column to bigint or double when all its non-null values allow it."""
    cols = df.columns
    checks = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`")
        not_int = v.isNotNull() & (~v.rlike(INTEGER_RE) | v.try_cast("bigint").isNull())
        not_num = v.isNotNull() & (~v.rlike(NUMBER_RE) | v.try_cast("double").isNull())
        checks += [F.count(F.when(not_int, 1)).alias(f"i{i}"), F.count(F.when(not_num, 1)).alias(f"d{i}"),
                   F.count(v).alias(f"n{i}")]
    stats = df.agg(*checks).first()
    out = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`")
        if stats[f"n{i}"] and stats[f"i{i}"] == 0:
            out.append(v.cast("bigint").alias(c))
        elif stats[f"n{i}"] and stats[f"d{i}"] == 0:
            out.append(v.cast("double").alias(c))
        else:
            out.append(v.alias(c))
    return df.select(*out)


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = True,
                      tokens: Sequence[str] = TABLE_NULL_TOKENS) -> DataFrame:
    """Read a headed CSV, null the missing-value tokens, then infer column types."""
    text = read_csv_text(spark, path, multi_line)
    return infer_types(text.select(*[null_tokens(F.col(f"`{c}`"), tokens).alias(c) for c in text.columns]))


def write_csv(df: DataFrame, path: str) -> None:
    """Write with a header; quotes doubled inside quoted fields; null as an empty field."""
    (df.write.option("header", "true").option("escape", '"').option("quote", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


# Raw exports ----------------------------------------------------------------------------

SPLIT_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("n_fields", T.IntegerType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
])


def split_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut each file into records: (export_id, record_no, field count, fields).

    Fields are put in the order of ``EXPORT_FIELDS`` by the file's header.  A field may
    have any length, so an unclosed quote spoils its own record and not the job.
    """
    csv.field_size_limit(sys.maxsize)
    out = {"export_id": [], "record_no": [], "n_fields": [], "fields": []}
    for batch in batches:
        for export_id, content in zip(batch["export_id"], batch["content"]):
            if content is None:
                continue
            reader = csv.reader(io.StringIO(content, newline=""))
            header = next(reader, None) or []
            moved = header != list(EXPORT_FIELDS) and sorted(header) == sorted(EXPORT_FIELDS)
            order = [header.index(name) for name in EXPORT_FIELDS] if moved else None
            record_no = 0
            for fields in reader:
                if not fields:
                    continue
                record_no += 1
                if order and len(fields) == len(order):
                    fields = [fields[i] for i in order]
                out["export_id"].append(int(export_id))
                out["record_no"].append(record_no)
                out["n_fields"].append(len(fields))
                out["fields"].append(fields)
                if len(out["fields"]) == RECORDS_AT_ONCE:
                    yield pd.DataFrame(out)
                    out = {name: [] for name in out}
    # Without values a column has no lists, and Spark takes it for numbers.
    if out["fields"]:
        yield pd.DataFrame(out)


def parse_timestamp_utc(text: Column) -> Column:
    """UTC wall-clock time of ``2021-07-03T05:12:07.000Z`` or ``2021-07-03 12:12:07+07:00``.

    A value without an offset is taken as UTC.  Anything else gives null.
    """
    pattern = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$"
    date = F.regexp_extract(text, pattern, 1)
    clock = F.regexp_extract(text, pattern, 2)
    zone = F.regexp_extract(text, pattern, 4)
    local = F.concat(date, F.lit(" "), clock).try_cast("timestamp_ntz")
    sign = F.when(F.substring(zone, 1, 1) == "-", -1).otherwise(1)
    minutes = F.when((zone == "") | (zone == "Z"), F.lit(0)).otherwise(
        sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int"))
    )
    return F.when(text.rlike(pattern), F.timestamp_add("MINUTE", -minutes, local))


def parse_exports(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records and quarantined records (export_id, record_no, reason, raw fields)."""
    # Small tables of large files come in few partitions; each file can go to another task.
    split = exports.select("export_id", "content").repartition("export_id").mapInPandas(split_records, SPLIT_SCHEMA)
    named = split.select(
        "export_id", "record_no", "n_fields", "fields",
        *[null_tokens(F.try_element_at("fields", F.lit(i + 1))).alias(f) for i, f in enumerate(EXPORT_FIELDS)],
    )
    typed = named
    reasons = [F.when(F.col("n_fields") != len(EXPORT_FIELDS), F.lit("field_count"))]
    for c in EXPORT_TIMESTAMPS:
        parsed = parse_timestamp_utc(F.col(f"`{c}`"))
        reasons.append(F.when(F.col(f"`{c}`").isNotNull() & parsed.isNull(), F.lit(f"timestamp:{c}")))
        typed = typed.withColumn(f"_{c}", parsed)
    for c in EXPORT_INTEGERS:
        v = F.col(f"`{c}`")
        ok = v.rlike(INTEGER_RE) & v.try_cast("bigint").isNotNull()
        reasons.append(F.when(v.isNotNull() & ~ok, F.lit(f"integer:{c}")))
        typed = typed.withColumn(f"_{c}", v.try_cast("bigint"))
    typed = typed.withColumn("_reason", F.coalesce(*reasons))
    good = typed.where(F.col("_reason").isNull()).select(
        "export_id", "record_no",
        *[F.col(f"_{c}").alias(c) if (c in EXPORT_TIMESTAMPS or c in EXPORT_INTEGERS) else F.col(f"`{c}`")
          for c in EXPORT_FIELDS],
    ).select(*EXPORT_OUTPUT)
    bad = typed.where(F.col("_reason").isNotNull()).select(
        "export_id", "record_no", F.col("_reason").alias("reason"), "fields"
    )
    return good, bad


def append_new(spark: SparkSession, df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append rows whose keys the table at ``path`` lacks; returns the whole table.

    Rerunning over the same input therefore adds nothing.
    """
    if path_exists(spark, path):
        existing = spark.read.schema(df.schema).parquet(path).select(*keys)
        df = df.join(existing, list(keys), "left_anti")
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
