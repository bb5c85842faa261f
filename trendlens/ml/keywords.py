"""Words that set the texts of one class apart from all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trendlens.operators.joins import bounded_broadcast


def class_keywords(texts: DataFrame, label: str, tokens: str = "tokens") -> DataFrame:
    """One row per class and word of its texts: ``texts``, ``texts_all`` and ``score``.

    A text counts once for each of its words.  The score is the chi-square statistic of
    the word against the class, negative where the word is rarer in the class than
    elsewhere, and 0 where either of them covers all texts.  Texts without a class are left out.
    """
    rows = texts.where(F.col(label).isNotNull())
    sizes = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_own"))
    n = float(rows.count())
    words = rows.select(label, F.explode(F.array_distinct(tokens)).alias("word"))
    found = words.groupBy(label, "word").agg(F.count(F.lit(1)).alias("texts"))
    # At most one row per class is left of a word here, however common it is.
    found = found.withColumn("texts_all", F.sum("texts").over(Window.partitionBy("word")))
    found = found.join(bounded_broadcast(sizes), label)
    both, own, having = (F.col(c).cast("double") for c in ("texts", "_own", "texts_all"))
    # With the four cells a, b, c, d of the word-by-class table, a * d - b * c = a * n - (a + b) * (a + c).
    lean = both * n - own * having
    spread = own * (n - own) * having * (n - having)
    score = F.when(spread == 0, 0.0).otherwise(n * lean * F.abs(lean) / spread)
    return found.select(label, "word", "texts", "texts_all", score.alias("score"))
