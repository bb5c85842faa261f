"""How long subjects stay, when most of them have not left yet.

The product-limit estimate: at every duration seen, the share that stays is multiplied
by the share of those still present who did not leave at that duration.  A subject
that has not left counts as present up to its own duration and not beyond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def survival_curve(subjects: DataFrame, group: str, duration: str, left: Column) -> DataFrame:
    """Per ``group`` and ``duration``: subjects ``at_risk``, those who ``churned`` then, and ``survival``.

    Subjects are counted per group and duration before any window, so a window sorts the
    distinct durations of a group and never its subjects.
    """
    counts = subjects.groupBy(group, duration).agg(
        F.count(F.lit(1)).alias("_subjects"), F.count(F.when(left, F.lit(1))).alias("churned")
    )
    up = Window.partitionBy(group).orderBy(duration).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everyone = Window.partitionBy(group)
    # Those with this duration or a longer one: all but the ones before.
    at_risk = F.sum("_subjects").over(everyone) - F.sum("_subjects").over(up) + F.col("_subjects")
    staying = counts.withColumn("at_risk", at_risk).withColumn("_stay", 1 - F.col("churned") / F.col("at_risk"))
    return staying.select(group, duration, "at_risk", "churned", F.product("_stay").over(up).alias("survival"))
