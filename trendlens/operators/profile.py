"""Table profiling: counts, shares, histograms, summaries and quantiles.

Everything is a grouped aggregation with map-side combine; per-class tables
(bin edges, class totals) have one row per class and feature and are joined
back by a size-checked broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendlens.operators.joins import bounded_broadcast
from trendlens.operators.quantiles import exact_quantiles

CHURN_NUMERIC = ("MonthlyCharges", "TotalCharges", "tenure")
CHURN_CATEGORICAL = (
    "gender", "Partner", "SeniorCitizen", "PhoneService", "StreamingTV", "InternetService",
    "PaperlessBilling",
)


def q(name: str):
    """Column reference that tolerates any column name."""
    return F.col(f"`{name}`")


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop ``columns``; naming a column the table lacks is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop unknown columns: {missing}")
    return df.drop(*columns)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; null never matches."""
    return df.where(q(column) == F.lit(value))


def head(df: DataFrame, n: int = 5, order_cols: Sequence[str] = ()) -> DataFrame:
    """``n`` rows: the first by ``order_cols`` if given, else any ``n``."""
    if order_cols:
        return df.orderBy(*order_cols).limit(n)
    return df.limit(n)


def count_distinct(df: DataFrame, column: str, out: str = "distinct") -> DataFrame:
    """One row: exact distinct non-null values of ``column`` and all rows."""
    return df.agg(
        F.count_distinct(q(column)).alias(out), F.count(F.lit(1)).alias("rows")
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value, most frequent first, ties by value."""
    return (
        df.where(q(column).isNotNull())
        .groupBy(q(column))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), F.asc(column))
    )


def class_shares(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value with its rows and its share of the non-null rows."""
    counts = df.where(q(column).isNotNull()).groupBy(q(column)).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class: the total runs over a small table.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("share", F.col("rows") / total)


def _long_values(df: DataFrame, class_col: str, features: Sequence[str]) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(f).alias("feature"), q(f).cast("double").alias("value")) for f in features
    ])
    return (
        df.select(q(class_col), F.explode(pairs).alias("kv"))
        .select(class_col, "kv.feature", "kv.value")
    )


def class_histogram(df: DataFrame, class_col: str = "Churn",
                    features: Sequence[str] = CHURN_NUMERIC,
                    classes: Sequence[str] = ("No", "Yes"), bins: int = 20) -> DataFrame:
    """Equal-width histograms of each feature, with edges of their own per class.

    Bin ``b`` holds values from ``lo + b*w`` up to, not including, the next
    edge; the last bin also holds the maximum.  A constant feature is widened
    by 0.5 on each side.  Empty bins are listed with 0 rows.
    """
    values = _long_values(df.where(q(class_col).isin(list(classes))), class_col, features)
    values = values.where(F.col("value").isNotNull())
    raw = values.groupBy(class_col, "feature").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    ranges = raw.select(
        class_col, "feature",
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))

    def edge(b):
        return F.col("lo") + b * F.col("w")

    joined = values.join(bounded_broadcast(ranges), [class_col, "feature"])
    b0 = F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")), F.lit(bins - 1)).cast("int")
    joined = joined.withColumn("_b", F.greatest(b0, F.lit(0)))
    joined = joined.withColumn(
        "_b", F.when((F.col("value") < edge(F.col("_b"))) & (F.col("_b") > 0), F.col("_b") - 1)
        .otherwise(F.col("_b"))
    )
    joined = joined.withColumn(
        "bin", F.when((F.col("value") >= edge(F.col("_b") + 1)) & (F.col("_b") < bins - 1), F.col("_b") + 1)
        .otherwise(F.col("_b"))
    )
    counts = joined.groupBy(class_col, "feature", "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = grid.join(counts, [class_col, "feature", "bin"], "left")
    return out.select(
        class_col, "feature", F.col("bin").cast("bigint").alias("bin"),
        edge(F.col("bin")).alias("bin_low"), edge(F.col("bin") + 1).alias("bin_high"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def category_class_counts(df: DataFrame, features: Sequence[str] = CHURN_CATEGORICAL,
                          class_col: str = "Churn") -> DataFrame:
    """Rows per (feature, value, class) for several categorical columns, nulls left out."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), q(f).cast("string").alias("value")) for f in features])
    long = df.select(q(class_col), F.explode(pairs).alias("kv")).select("kv.feature", "kv.value", class_col)
    return (
        long.where(F.col("value").isNotNull() & q(class_col).isNotNull())
        .groupBy("feature", "value", class_col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each column.

    Quartiles interpolate linearly at position (count - 1) * p and are found for all
    columns together; use :func:`approx_quartiles` where a sketch is near enough.
    """
    cols = list(columns or df.columns)
    aggs = []
    for i, c in enumerate(cols):
        v = q(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
        ]
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), q(c).cast("double").alias("value")) for c in cols])
    quartiles = exact_quantiles(df.select(F.inline(values)), "column_name", "value")
    stats = df.agg(*aggs).select(F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ])))
    return stats.join(bounded_broadcast(quartiles), "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def approx_quartiles(df: DataFrame, columns: Sequence[str] = CHURN_NUMERIC[::-1],
                     accuracy: int = 10_000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch; rank error at most n / accuracy."""
    aggs = [
        F.percentile_approx(q(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"p{i}")
        for i, c in enumerate(columns)
    ]
    row = df.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"p{i}")[0].alias("q25"),
                 F.col(f"p{i}")[1].alias("q50"), F.col(f"p{i}")[2].alias("q75"))
        for i, c in enumerate(columns)
    ])))
