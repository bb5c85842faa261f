"""Which tags go together, counted over the videos that carry them.

A pair of tags is counted once per video, so the work grows with the tags on one
video and never with the videos of one tag: a tag on a third of all videos gives many
(pair, 1) rows, which are summed inside each task before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.operators.joins import bounded_broadcast

NO_TAGS = "[none]"


def split_tags(text: Column) -> Column:
    """The tags between '|' signs, without enclosing double quotes; empty parts give none."""

    def bare(part: Column) -> Column:
        quoted = (F.length(part) >= 2) & part.startswith('"') & part.endswith('"')
        return F.when(quoted, F.substring(part, F.lit(2), F.length(part) - 2)).otherwise(part)

    parts = F.transform(F.split(text, r"\|", -1), bare)
    return F.when(text == NO_TAGS, F.array().cast("array<string>")).otherwise(F.filter(parts, lambda tag: tag != ""))


def tag_associations(rows: DataFrame, key: str = "video_id", tags: str = "tags") -> DataFrame:
    """Every pair of tags that some ``key`` has both of, with its lift over chance.

    A key has the tags of all its rows, each once.  Returns tag_a, tag_b (in code-point
    order), videos (keys with both), videos_a, videos_b and lift = videos * n /
    (videos_a * videos_b), where n counts all keys, also those without tags.
    """
    n = rows.agg(F.count_distinct(key)).first()[0]
    carried = rows.select(key, F.explode(split_tags(F.col(tags))).alias("tag")).distinct()
    sets = carried.groupBy(key).agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    single = carried.groupBy("tag").agg(F.count(F.lit(1)).alias("videos"))
    first = sets.select("tags", F.posexplode("tags").alias("at", "tag_a"))
    rest = F.slice("tags", F.col("at") + 2, F.size("tags"))
    pairs = first.select("tag_a", F.explode(rest).alias("tag_b")).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("videos"))
    small = bounded_broadcast(single)
    out = (
        pairs.join(small.select(F.col("tag").alias("tag_a"), F.col("videos").alias("videos_a")), "tag_a")
        .join(small.select(F.col("tag").alias("tag_b"), F.col("videos").alias("videos_b")), "tag_b")
    )
    lift = F.col("videos").cast("double") * n / (F.col("videos_a").cast("double") * F.col("videos_b"))
    return out.select("tag_a", "tag_b", "videos", "videos_a", "videos_b", lift.alias("lift"))
