"""Exact quantiles per group without gathering a group in one task.

Equal values are counted first, so what is sorted is the distinct values.  Each of
them then gets its exact position within its group from range buckets, and the one or
two values around a quantile are picked by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.joins import bounded_broadcast
from trendlens.operators.ranking import DEFAULT_ROWS_PER_BUCKET, positions
from trendlens.session import stored

QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(
    rows: DataFrame,
    group: str,
    value: str,
    shares: Sequence[float] = QUARTILES,
    names: Sequence[str] = ("q25", "q50", "q75"),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Per non-null ``group``: the number of non-null values (``values``) and one column per share.

    The quantile of share p sits at position (values - 1) * p of the sorted values and is
    interpolated linearly between its neighbours.
    """
    some = rows.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    some = some.select(group, F.col(value).cast("double").alias("_value"))
    counted = stored(some.groupBy(group, "_value").agg(F.count(F.lit(1)).alias("_copies")), "value-counts")
    totals = counted.groupBy(group).agg(F.sum("_copies").alias("_total"))
    placed = positions(counted, ["_value"], "_value", part_cols=[group], weight_col="_copies",
                       rows_per_bucket=rows_per_bucket, out_col="_start")
    placed = placed.join(bounded_broadcast(totals), group)

    def value_at(position):
        """The group's value at a position: exactly one row covers it."""
        covers = (F.col("_start") <= position) & (position < F.col("_start") + F.col("_copies"))
        return F.max(F.when(covers, F.col("_value")))

    picks = []
    for i, share in enumerate(shares):
        at = (F.col("_total") - 1) * F.lit(float(share))
        picks += [value_at(F.floor(at)).alias(f"_low{i}"), value_at(F.ceil(at)).alias(f"_high{i}")]
    found = placed.groupBy(group, "_total").agg(*picks)
    out = []
    for i, (share, name) in enumerate(zip(shares, names, strict=True)):
        at = (F.col("_total") - 1) * F.lit(float(share))
        low, high = F.col(f"_low{i}"), F.col(f"_high{i}")
        out.append((low + (high - low) * (at - F.floor(at))).alias(name))
    return found.select(group, F.col("_total").alias("values"), *out)
