"""Toxic passages by maximum-scoring segments of word log-odds.

A word's score is how much likelier toxic documents hold it than clean ones, under
a Dirichlet prior taken from the whole corpus.  A linear scan finds every
separate passage with the highest total, and extreme-value statistics tell how
surprising a total is in a clean text of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.common import (
    cut_lineage,
    id_remainder,
    labelled_sample,
    map_slices,
    read_documents,
    text_slices,
    word_hashes,
)

# Labelled rows that the word scores and the calibration are fitted on, at most.
MAX_LABELLED = 50_000
MIN_TOXIC_DOCS = 3
PRIOR_DOCS = 200.0
DRIFT = 0.25
PASSAGES = "array<struct<first_word:int,last_word:int,score:double>>"


@dataclass
class ToxicWords:
    """Hashes of words that mark toxic text, in order, with their scores.

    ``decay`` is the rate at which high passage totals get rarer in clean text.
    """

    hashes: np.ndarray
    scores: np.ndarray
    decay: float


def docs_per_word(texts: DataFrame, words: np.ndarray | None = None) -> DataFrame:
    """word, and how many rows of each ``label`` (1, 0, null) hold it.

    Only ``words`` are counted if given; word 0 then counts all words of clean rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            hashes, offsets = word_hashes(rows.column("text"))
            label = rows.column("label").fill_null(2).to_numpy()
            text = np.repeat(np.arange(len(label)), np.diff(offsets))
            size = int(np.diff(offsets)[label == 0].sum())
            if words is not None:
                at = np.minimum(np.searchsorted(words, hashes), max(0, len(words) - 1))
                known = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
                hashes, text = hashes[known], text[known]
            pairs = pd.DataFrame({"word": hashes, "text": text}).drop_duplicates()
            pairs["label"] = label[pairs["text"]]
            n = pairs.groupby(["word", "label"]).size().unstack(fill_value=0).reindex(columns=[0, 1, 2], fill_value=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(n.index.to_numpy(np.int64), 0))]
                + [pa.array(np.append(n[k].to_numpy(np.int64), size * (k == 0))) for k in (0, 1, 2)],
                names=["word", "clean", "toxic", "other"],
            )

    counted = texts.select("text", F.col("label").cast("int")).mapInArrow(count, "word long, clean long, toxic long, other long")
    return counted.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("clean", "toxic", "other")])


def fit_toxic_words(docs: DataFrame, sample: DataFrame) -> ToxicWords:
    """Learn word scores from the documents named in ``sample`` (doc_id, label).

    Documents outside the sample set the prior.  A word counts only as far as its
    log-odds exceed two standard deviations, so rare words get no score.
    """
    joined = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left")
    candidates = docs_per_word(joined.where("label = 1")).where((F.col("toxic") >= MIN_TOXIC_DOCS) & (F.col("word") != 0))
    words = np.sort(candidates.select("word").toPandas()["word"].to_numpy(np.int64))
    counts = docs_per_word(joined, words).toPandas().set_index("word")
    clean_words = max(1, int(counts["clean"].get(0, 0)))
    counts = counts.drop(index=0, errors="ignore").sort_index()
    n = joined.groupBy("label").count().toPandas().set_index("label")["count"]
    toxic_docs, clean_docs = int(n.get(1, 0)), int(n.get(0, 0))

    prior = PRIOR_DOCS * counts.sum(axis=1).to_numpy(float) / max(1, int(n.sum()))
    toxic, clean = counts["toxic"] + prior, counts["clean"] + prior
    odds = np.log(toxic / (toxic_docs + PRIOR_DOCS + 1e-9 - toxic)) - np.log(clean / (clean_docs + PRIOR_DOCS + 1e-9 - clean))
    score = (odds - 2 * np.sqrt(1 / toxic + 1 / clean)).to_numpy(float)
    keep = score > DRIFT
    rate = (clean.to_numpy(float) / clean_words)[keep]
    return ToxicWords(counts.index.to_numpy(np.int64)[keep], score[keep], decay_rate(score[keep] - DRIFT, rate))


def decay_rate(gains: np.ndarray, rates: np.ndarray) -> float:
    """The positive root x of: the mean of exp(x * word score) in clean text is 1."""
    low, high = 0.0, 50.0
    for _ in range(100):
        x = (low + high) / 2
        mean = (rates * np.exp(np.minimum(x * gains, 500))).sum() + (1 - min(1.0, rates.sum())) * np.exp(-x * DRIFT)
        low, high = (x, high) if mean < 1 else (low, x)
    return max(low, 1e-3)


def best_passages(places: list[int], gains: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring passages (first word, last word, total) of one text.

    ``places`` are the words with a positive gain; every other word costs
    ``DRIFT``.  Each candidate keeps the running total before and after it; a new
    one absorbs earlier ones back to the last that began lower, if the total since
    then has risen.  Every candidate is added and absorbed once.
    """
    found: list[list[float]] = []
    total, previous = 0.0, -1
    for place, gain in zip(places, gains):
        total -= DRIFT * (place - previous - 1)
        previous = place
        first, left = place, total
        total += gain
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j = int(found[j][4])
            if j < 0 or found[j][3] >= total:
                found.append([first, place, left, total, j])
                break
            first, left = int(found[j][0]), found[j][2]
            del found[j:]
    return [(int(a), int(b), right - left) for a, b, left, right, _ in found]


def toxic_passages(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """doc_id, words (their number) and the scored passages of each whole text.

    A null or empty text has no words and no passages.  Other columns are ignored.
    """
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())]))

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = word_hashes(rows.column("text"))
        found: list[list[dict]] = [[] for _ in range(rows.num_rows)]
        if len(model.hashes):
            at = np.minimum(np.searchsorted(model.hashes, hashes), len(model.hashes) - 1)
            marked = np.flatnonzero(model.hashes[at] == hashes)
            bounds = np.searchsorted(marked, offsets)
            for text in np.flatnonzero(np.diff(bounds)):
                own = marked[bounds[text] : bounds[text + 1]]
                passages = best_passages((own - offsets[text]).tolist(), (model.scores[at[own]] - DRIFT).tolist())
                found[text] = [{"first_word": a, "last_word": b, "score": s} for a, b, s in passages]
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(found, kind)],
            names=["doc_id", "words", "passages"],
        )

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), work, f"doc_id long, words long, passages {PASSAGES}")


def surprise(model: ToxicWords, scale: float) -> Column:
    """How surprising a text's passages are in clean text of its length.

    A passage of total s is expected scale * words * exp(-decay * s) times; the
    surprises (negative logarithms) of all passages expected less than once add up.
    """
    expected = F.log(F.lit(scale) * F.greatest("words", F.lit(1)))
    return F.aggregate(
        "passages",
        F.lit(0.0),
        lambda total, p: total + F.greatest(F.lit(0.0), p["score"] * model.decay - expected),
    )


def logistic_fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope (never negative) and intercept of a one-variable logistic regression."""
    a, b = 0.0, float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w = p * (1 - p) + 1e-9
        gradient = np.array([(x * (y - p)).sum() - ridge * a, (y - p).sum() - ridge * b])
        hessian = np.array([[(w * x * x).sum() + ridge, (w * x).sum()], [(w * x).sum(), w.sum() + ridge]])
        step = np.clip(np.linalg.solve(hessian, gradient), -2, 2)
        a, b = a + step[0], b + step[1]
    return max(a, 0.0), b


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each document is toxic, learned from ``labels`` (doc_id, toxic).

    Word scores come from three quarters of the labelled sample; the rest, which
    those scores have not seen, sets the extreme-value scale and the probability.
    """
    sample = cut_lineage(labelled_sample(labels, "toxic", MAX_LABELLED))
    calibrating = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    model = fit_toxic_words(docs, sample.where(~calibrating))
    found = cut_lineage(toxic_passages(docs, model))
    held = found.join(F.broadcast(sample.where(calibrating)), "doc_id")
    top = F.coalesce(F.array_max(F.transform("passages", lambda p: p["score"])), F.lit(0.0))
    clean = held.where("label = 0").agg(F.count("*"), F.sum(F.col("words") * F.exp(-top * model.decay))).first()
    scale = float(clean[0] / clean[1]) if clean[1] else 1.0
    rows = held.select(surprise(model, scale).alias("x"), "label").toPandas()
    slope, intercept = logistic_fit(np.log1p(rows["x"].to_numpy(float)), rows["label"].to_numpy(float))
    logit = F.log1p(surprise(model, scale)) * slope + intercept
    return found.select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"), "passages")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents by a model that has not seen a fifth of the labels."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(id_remainder("doc_id", 5) != 0)
    return score_toxicity(read_documents(spark, base_dir), labels).select(
        "doc_id",
        (id_remainder("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )
