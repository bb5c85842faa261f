"""Language identification that allows for several languages in one document.

A text is read as short windows of character trigrams.  Expectation-maximisation
over the windows' likelihoods gives the share of each language; languages that do
not raise the likelihood by more than a penalty are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.common import id_remainder, map_slices, read_documents, text_slices, utf8_buffer

UNDETERMINED = "und"
GRAM_BITS = 15
NO_GRAM = 1 << GRAM_BITS
GRAMS_PER_WINDOW = 48
# Letters stay as they are; every other ASCII byte counts as a space.
AS_LETTER = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)
PREDICTION = "lang_pred string, score double, languages array<struct<lang:string,share:double>>"


@dataclass
class LanguageModel:
    """Log-probability of every trigram code in every language (last column: 0)."""

    languages: list[str]
    log_prob: np.ndarray


def gram_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of the padded lower-case texts, and the n + 1 offsets.

    Each text has as many codes as padded bytes; codes that would cross its end,
    and runs of spaces, are ``NO_GRAM``.
    """
    data, offsets = utf8_buffer(pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", ""))
    letters = AS_LETTER[data].astype(np.uint32)
    codes = np.full(len(data), NO_GRAM, np.int32)
    if len(data) > 2:
        gram = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
        hashed = (gram * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
        codes[:-2] = np.where(gram == 0x202020, NO_GRAM, hashed)
    ends = offsets[1:]
    codes[ends - 1] = codes[ends - 2] = NO_GRAM
    return codes, offsets


def fit_languages(texts: DataFrame) -> LanguageModel:
    """Learn from all rows of ``texts`` (text, lang); null languages are ignored.

    Only trigram counts reach the driver: a fixed number for each language.
    """
    known = texts.where(F.col("lang").isNotNull()).select("text", "lang")
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    width = NO_GRAM + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * width, np.int64)
        for rows in text_slices(batches):
            codes, offsets = gram_codes(rows.column("text"))
            lang = pc.index_in(rows.column("lang"), pa.array(languages, pa.string())).to_numpy()
            total += np.bincount(codes + np.repeat(lang.astype(np.int64) * width, np.diff(offsets)), minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    table = np.zeros(len(languages) * width)
    counted = known.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table[counted["cell"].to_numpy(np.int64)] = counted["n"]
    table = table.reshape(-1, width)[:, :NO_GRAM] + 0.5
    log_prob = np.log(table / table.sum(axis=1, keepdims=True))
    return LanguageModel(languages, np.pad(log_prob, ((0, 0), (0, 1))).astype(np.float32))


def estimate_shares(
    fit: np.ndarray, first: np.ndarray, text: np.ndarray, allowed: np.ndarray, rounds: int = 12
) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text and its log-likelihood, by EM over its windows.

    ``fit`` holds each window's log-likelihood per language, ``first`` each text's
    first window, ``text`` each window's text and ``allowed`` the languages that a
    text may use.
    """
    top = fit.max(axis=1, keepdims=True)
    likelihood = np.exp(np.maximum(fit - top, -600))
    windows = np.diff(first, append=len(fit))[:, None]
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        joint = likelihood * share[text]
        total = joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint / total, first, axis=0) / windows
    total = (likelihood * share[text]).sum(axis=1)
    return share, np.add.reduceat(np.log(total) + top[:, 0], first)


def mixture(model: LanguageModel, texts: pa.Array, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Shares over all languages, and over the languages that the penalty leaves."""
    codes, offsets = gram_codes(texts)
    windows = -(-np.diff(offsets) // GRAMS_PER_WINDOW)
    first = np.cumsum(windows) - windows
    text = np.repeat(np.arange(len(texts)), windows)
    starts = offsets[text] + GRAMS_PER_WINDOW * (np.arange(len(text)) - first[text])
    fit = np.stack([np.add.reduceat(row[codes], starts) for row in model.log_prob], axis=1).astype(np.float64)

    everything, _ = estimate_shares(fit, first, text, np.ones((len(texts), len(model.languages))))
    ranks = np.argsort(np.argsort(-everything, axis=1, kind="stable"), axis=1)
    chosen, best = estimate_shares(fit, first, text, (ranks < 1).astype(float), 1)
    open_texts = np.arange(len(texts))
    for size in range(2, len(model.languages) + 1):
        if not len(open_texts):
            break
        rows = np.isin(text, open_texts)
        own = np.searchsorted(open_texts, text[rows])
        own_first = np.searchsorted(own, np.arange(len(open_texts)))
        share, value = estimate_shares(fit[rows], own_first, own, (ranks[open_texts] < size).astype(float))
        value -= penalty * (size - 1) * np.log1p(windows[open_texts])
        better = value > best[open_texts]
        open_texts = open_texts[better]
        chosen[open_texts], best[open_texts] = share[better], value[better]
    return everything, chosen


def predict_languages(docs: DataFrame, model: LanguageModel, penalty: float = 3.0) -> DataFrame:
    """``row`` (the whole input row), its main language, that language's share, and the mixture.

    The share is the one before any language is left out.  A null text, a text
    without letters, or an empty model gives ``und``, score 0 and no languages.
    """
    rows_in = docs.select(F.struct(*docs.columns).alias("row"), "text")
    kind_in = rows_in.schema["row"].dataType.simpleString()

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = rows.column("text")
        readable = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        readable &= bool(model.languages)
        names = np.full(len(texts), UNDETERMINED, object)
        score, lists = np.zeros(len(texts)), [[] for _ in range(len(texts))]
        if readable.any():
            everything, chosen = mixture(model, texts.filter(pa.array(readable)), penalty)
            main = chosen.argmax(axis=1)
            names[readable] = np.array(model.languages, object)[main]
            score[readable] = everything[np.arange(len(main)), main]
            for at, shares in zip(np.flatnonzero(readable), chosen):
                lists[at] = [{"lang": model.languages[i], "share": float(shares[i])} for i in np.argsort(-shares) if shares[i] > 0.005]
        kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
        return pa.RecordBatch.from_arrays(
            [rows.column("row"), pa.array(names, pa.string()), pa.array(score), pa.array(lists, kind)],
            names=["row", "lang_pred", "score", "languages"],
        )

    return map_slices(rows_in, work, f"row {kind_in}, {PREDICTION}")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of all documents by a model that has not seen a third of them."""
    docs = read_documents(spark, base_dir)
    model = fit_languages(docs.where(id_remainder("doc_id", 3) != 1))
    found = predict_languages(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", "lang_pred", "score", "languages").withColumn("held_out", id_remainder("doc_id", 3) == 1)
