"""Language identification from character n-gram profiles.

*Fit*: from labelled texts, count every 1-, 2- and 3-letter run inside words
(words are maximal runs of Unicode letters, lower-cased) per language, and
store add-one smoothed log probabilities for every (language, n-gram) pair.

*Score*: a text's n-grams (from its first 500 code points, lower-cased) that
the profile knows are summed per language; the best-scoring language wins,
ties to the smaller code.  A text with no known n-gram gets no tag.

Both are Spark jobs.  Texts are scored where they are read: the profile (bounded
by the alphabet, not by the data) goes to the tasks as arrays, so no text is
shuffled.  Profiles with very many letters, and several profiles at once, are
joined to the n-grams of each distinct text instead, with the same tags.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.operators.joins import bounded_broadcast
from trendlens.session import stored

MAX_NGRAM = 3
SCORE_CHARS = 500
SCORE_DIGITS = 9
MAX_LETTERS = 255
MAX_PROFILE_ROWS = 1_000_000


def letter_ngrams(text: Column, max_chars: int | None = None, max_n: int = MAX_NGRAM) -> Column:
    """Every run of 1..max_n letters inside the words of lower-cased ``text``."""
    lowered = F.lower(text)
    if max_chars is not None:
        lowered = F.substring(lowered, 1, max_chars)
    words = F.regexp_extract_all(lowered, F.lit(r"\p{L}+"), 0)

    def grams_of(w):
        size = F.length(w)
        return F.flatten(F.transform(
            F.sequence(F.lit(1), F.lit(max_n)),
            lambda n: F.transform(
                F.filter(F.sequence(F.lit(1), size), lambda i: i + n - 1 <= size),
                lambda i: F.substring(w, i, n),
            ),
        ))

    return F.flatten(F.transform(words, grams_of))


def word_counts(texts: DataFrame, text_col: str, lang_col: str, fold: Column) -> DataFrame:
    """(fold, lang, word, count) of all texts; the empty word counts the texts of a language."""
    words = F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(r"\p{L}+"), 0)
    seen = texts.where(F.col(text_col).isNotNull()).select(
        fold.alias("fold"), F.lower(F.trim(F.col(lang_col))).alias("lang"),
        F.explode(F.array_append(words, F.lit(""))).alias("word"),
    )
    return seen.groupBy("fold", "lang", "word").agg(F.count(F.lit(1)).alias("count"))


def ngram_counts(texts: DataFrame, text_col: str, lang_col: str, fold: Column) -> DataFrame:
    """(fold, lang, ngram, count) of all texts; the empty n-gram counts the texts of a language.

    Each different word is cut into n-grams only once.
    """
    grams = F.when(F.col("word") == "", F.array(F.lit(""))).otherwise(letter_ngrams(F.col("word")))
    seen = word_counts(texts, text_col, lang_col, fold).select("fold", "lang", F.explode(grams).alias("ngram"), "count")
    return seen.groupBy("fold", "lang", "ngram").agg(F.sum("count").alias("count"))


def profiles_from_counts(counts: DataFrame) -> DataFrame:
    """(fold, lang, ngram, n, count, log_prob) for every language and n-gram seen in a fold.

    log_prob = ln((count + 1) / (N(lang, n) + V(n))) where N counts the
    occurrences of length-n grams under the label and V the distinct length-n
    grams under all labels.
    """
    labels = counts.where(F.col("ngram") == "").groupBy("fold").agg(F.collect_set("lang").alias("labels"))
    counts = counts.where(F.col("ngram") != "").withColumn("n", F.length("ngram"))
    totals = counts.groupBy("fold", "lang", "n").agg(F.sum("count").alias("_N"))
    grams = counts.select("fold", "ngram", "n").distinct()
    vocab = grams.groupBy("fold", "n").agg(F.count(F.lit(1)).alias("_V"))
    grid = grams.join(bounded_broadcast(labels), "fold").withColumn("lang", F.explode("labels")).drop("labels")
    full = (
        grid.join(counts.select("fold", "lang", "ngram", "count"), ["fold", "lang", "ngram"], "left")
        .join(bounded_broadcast(totals), ["fold", "lang", "n"], "left")
        .join(bounded_broadcast(vocab), ["fold", "n"])
        .fillna(0, subset=["count", "_N"])
    )
    log_prob = F.log((F.col("count") + 1) / (F.col("_N") + F.col("_V")))
    return full.select(
        "fold", "lang", "ngram", F.col("n").cast("bigint").alias("n"), F.col("count").cast("bigint").alias("count"),
        log_prob.alias("log_prob"),
    )


def fit_profile(texts: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, ngram, n, count, log_prob) for every label and every n-gram seen."""
    counts = stored(ngram_counts(texts, text_col, lang_col, F.lit(0)), "ngram-counts")
    return profiles_from_counts(counts).drop("fold")


def fit_held_out_profiles(texts: DataFrame, fold: Column, folds: int, text_col: str = "text",
                          lang_col: str = "lang") -> DataFrame:
    """For each fold 0 to ``folds`` - 1, the profile of the texts outside it, with its number in ``fold``.

    Texts are read once: a fold's own counts are taken off the counts of all texts.
    """
    own = ngram_counts(texts, text_col, lang_col, fold)
    rest = [
        F.struct(F.lit(f).alias("fold"), (F.sum("count") - F.sum(F.when(F.col("fold") == f, F.col("count")).otherwise(0))).alias("count"))
        for f in range(folds)
    ]
    others = own.groupBy("lang", "ngram").agg(F.array(*rest).alias("rest")).select("lang", "ngram", F.inline("rest"))
    return profiles_from_counts(stored(others.where(F.col("count") > 0), "ngram-counts"))


def _text_key(col: Column) -> list[Column]:
    """Two independent 64-bit hashes of a text; together they identify it.

    Null texts match nothing, and get scattered first keys so that no task gathers them.
    """
    spread = F.when(col.isNull(), F.monotonically_increasing_id()).otherwise(F.xxhash64(col))
    return [spread.alias("_k1"), F.when(col.isNotNull(), F.xxhash64(F.lit("\u0001"), col)).alias("_k2")]


def score_texts(texts: DataFrame, text_col: str, profile: DataFrame,
                max_chars: int = SCORE_CHARS, parts: Sequence[str] = ()) -> DataFrame:
    """(parts..., _k1, _k2, lang) for every distinct non-null text that has a known n-gram.

    An n-gram brings its log probabilities under all languages in one array, so a text
    gives one row per n-gram, whatever the number of languages.
    """
    keys = [*parts, "_k1", "_k2"]
    labels = [r.lang for r in profile.select("lang").distinct().orderBy("lang").collect()]
    if not labels:
        return texts.select(*parts, *_text_key(F.col(text_col)), F.lit(None).cast("string").alias("lang")).limit(0)
    distinct = (
        texts.where(F.col(text_col).isNotNull())
        .select(*parts, *_text_key(F.col(text_col)), F.col(text_col).alias("_text"))
        .dropDuplicates(keys)
    )
    grams = distinct.select(*keys, F.explode(letter_ngrams(F.col("_text"), max_chars)).alias("ngram"))
    by_label = F.array(*[F.max(F.when(F.col("lang") == label, F.col("log_prob"))) for label in labels])
    known = profile.groupBy(*parts, "ngram").agg(by_label.alias("_scores"))
    sums = [F.round(F.sum(F.col("_scores")[i]), SCORE_DIGITS) for i in range(len(labels))]
    scores = grams.join(bounded_broadcast(known), [*parts, "ngram"]).groupBy(*keys).agg(F.array(*sums).alias("_scores"))
    # The first of the best scores belongs to the smallest label, as labels are sorted.
    best = F.array_position("_scores", F.array_max("_scores")).cast("int")
    return scores.select(*keys, F.array(*[F.lit(label) for label in labels])[best - 1].alias("lang"))


class ProfileArrays:
    """A profile as arrays that find the best language of many texts at once.

    Every letter starts up to three n-grams, each the start of the next.  ``totals`` has the
    added log probabilities of an n-gram and its known starts, so the longest known n-gram
    at a letter stands for all of them.
    """

    def __init__(self, scores: pd.DataFrame):
        """``scores`` has a row for each n-gram and a column for each language, in order."""
        self.languages = np.array(scores.columns, object)
        self.letters = np.array(sorted({ord(c) for gram in scores.index for c in gram}), np.int64)
        known = dict(zip(scores.index, scores.to_numpy()))
        self.grams = sorted(known, key=len)
        sums = [sum(known[gram[:n]] for n in range(1, len(gram) + 1) if gram[:n] in known) for gram in self.grams]
        self.totals = np.array([np.zeros(len(self.languages)), *sums]).T.copy()

    def longest_known(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of each letter, and for every three numbers the place in ``totals`` of the longest known start."""
        number = np.zeros(0x110000, np.int32)
        number[self.letters] = np.arange(1, len(self.letters) + 1)
        place = np.zeros((len(self.letters) + 1,) * MAX_NGRAM, np.int32)
        for i, gram in enumerate(self.grams, 1):
            place[tuple(number[ord(c)] for c in gram)] = i
        return number, place.ravel()

    def best(self, texts: Sequence[str], number: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The language of each lower-cased text, None without a known n-gram."""
        # The zeros end a text's last n-grams.
        joined = "".join([text + "\0" * MAX_NGRAM for text in texts])
        letters = number[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
        owner = np.repeat(np.arange(len(texts)), [len(text) + MAX_NGRAM for text in texts])
        start = np.flatnonzero(letters)
        code = np.zeros(len(start), np.int64)
        for i in range(MAX_NGRAM):
            code = code * (len(self.letters) + 1) + letters[start + i]
        found, owner = place[code], owner[start]
        sums = np.array([np.bincount(owner, total[found], len(texts)) for total in self.totals])
        best = self.languages[np.round(sums, SCORE_DIGITS).argmax(axis=0)]
        best[np.bincount(owner, found > 0, len(texts)) == 0] = None
        return best


def profile_arrays(profile: DataFrame) -> ProfileArrays | None:
    """``profile`` as arrays; None if it is too large for that or has no language."""
    rows = profile.select("ngram", "lang", "log_prob").limit(MAX_PROFILE_ROWS + 1).toPandas()
    scores = rows.pivot_table(index="ngram", columns="lang", values="log_prob", aggfunc="max", fill_value=0.0)
    if len(rows) > MAX_PROFILE_ROWS or scores.empty or len(set("".join(scores.index))) > MAX_LETTERS:
        return None
    return ProfileArrays(scores)


def language_of(text: Column, arrays: ProfileArrays) -> Column:
    """The language of each lower-cased text."""

    @F.pandas_udf("string")
    def best_language(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        number, place = arrays.longest_known()
        for texts in batches:
            which, different = pd.factorize(texts)
            found = np.append(arrays.best(list(different), number, place), None)
            yield pd.Series(found[which], dtype=object)

    # Otherwise a filter on the tag would have every text scored twice.
    return best_language.asNondeterministic()(text)


def tag_language(df: DataFrame, text_col: str, profile: DataFrame, out_col: str,
                 max_chars: int = SCORE_CHARS, parts: Sequence[str] = ()) -> DataFrame:
    """Add ``out_col``: the detected language of ``text_col`` (null when undetectable).

    With ``parts``, a row is scored by the profile rows that have its values there.  Where tags
    are joined back on the text's hash key, a text repeated on a large share of the rows is
    one skewed join key, which adaptive execution splits.
    """
    arrays = None if parts else profile_arrays(profile)
    if arrays:
        return df.withColumn(out_col, language_of(F.substring(F.lower(F.col(text_col)), 1, max_chars), arrays))
    tags = score_texts(df, text_col, profile, max_chars, parts).withColumnRenamed("lang", out_col)
    keyed = df.select("*", *_text_key(F.col(text_col)))
    return keyed.join(tags, [*parts, "_k1", "_k2"], "left").drop("_k1", "_k2")
