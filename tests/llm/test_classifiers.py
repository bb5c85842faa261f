import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trendlens.llm import language_mixture, quality_rules, toxicity


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return str(data_root / "sf0.01")


def accuracy(spark, tables, scored, label):
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(F.col(label).isNotNull())
    held = scored.where("held_out").join(labels, "doc_id")
    assert scored.count() == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    return held.select(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_quality_on_held_out_labels(spark, tables):
    assert accuracy(spark, tables, quality_rules.document_quality(spark, tables), "quality") > 0.93


def test_toxicity_on_held_out_labels(spark, tables):
    assert accuracy(spark, tables, toxicity.document_toxicity(spark, tables), "toxic") > 0.93


def test_language_on_held_out_documents(spark, tables):
    found = language_mixture.document_languages(spark, tables).where("held_out")
    known = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    right = found.join(known, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_two_languages_in_one_text_get_their_shares():
    # Made-up languages with their own letters.
    rng = random.Random(2)
    make = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    texts = pa.array([make("abcd ", 2000) + make("wxyz ", 1000), make("abcd ", 900)])
    codes = {}
    for name, letters in (("one", "abcd "), ("two", "wxyz ")):
        grams, _ = language_mixture.gram_codes(pa.array([make(letters, 20000)]))
        codes[name] = [math.log(0.5 + n) for n in np.bincount(grams, minlength=language_mixture.NO_GRAM + 1)]
        codes[name][-1] = 0.0
    model = language_mixture.LanguageModel(list(codes), np.array(list(codes.values()), "f4"))
    _, shares = language_mixture.mixture(model, texts, 3.0)
    assert shares[0] == pytest.approx([2 / 3, 1 / 3], abs=0.03)
    assert shares[1].tolist() == [1.0, 0.0]


def brute_passages(gains):
    """Maximal scoring runs by definition: take the best run, then split around it."""
    def best(a, b):
        runs = [(sum(gains[i:j]), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
        top = max(runs, default=(0, 0, 0, 0))
        if top[0] <= 1e-9:
            return []
        _, _, i, j = max((r for r in runs if abs(r[0] - top[0]) < 1e-9), key=lambda r: r[1])
        return best(a, i) + [(i, j - 1)] + best(j, b)

    return best(0, len(gains))


def test_passages_match_the_definition():
    rng = random.Random(4)
    for _ in range(200):
        gains = [rng.choice([-toxicity.DRIFT] * 3 + [0.3, 1.13, 2.57]) for _ in range(25)]
        places = [i for i, g in enumerate(gains) if g > 0]
        found = toxicity.best_passages(places, [gains[i] for i in places])
        want = brute_passages(gains)
        assert sum(s for *_, s in found) == pytest.approx(sum(sum(gains[a:b + 1]) for a, b in want))


def test_odd_and_empty_rows(spark, odd_docs):
    labels = spark.createDataFrame([(5, 1, 1), (7, 0, 0), (8, None, None), (None, 1, 1)], "doc_id long, toxic int, quality int")
    for docs in (odd_docs, odd_docs.limit(0)):
        for known in (labels, labels.limit(0)):
            scored = toxicity.score_toxicity(docs, known).collect()
            assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
        statistics = quality_rules.text_statistics(docs)
        assert statistics.count() == docs.count()
        rules = quality_rules.fit_rules(statistics.withColumn("label", F.lit(1)))
        assert all(0 < r.p < 1 for r in statistics.select(quality_rules.score_column(rules).alias("p")).collect())
        found = language_mixture.predict_languages(docs, language_mixture.fit_languages(docs)).collect()
        assert len(found) == docs.count()
        assert all(r.lang_pred == "und" for r in found if not any(c.isalpha() for c in r.row.text or ""))


def test_rules_come_out_as_columns(spark):
    rows = spark.range(400).select(*[(F.rand(i) if c != "upper_share" else F.col("id") / 400).alias(c) for i, c in enumerate(quality_rules.STATISTICS)])
    rows = rows.withColumn("label", (F.col("upper_share") < 0.3).cast("int"))
    score = quality_rules.score_column(quality_rules.fit_rules(rows))
    assert rows.select(F.avg(((score > 0.5).cast("int") == F.col("label")).cast("int"))).first()[0] > 0.98
