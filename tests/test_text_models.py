"""TF-IDF, reports and folds against brute force on small texts made up here."""

import math
from collections import Counter

import pytest
import regex
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from trendlens.ml import text_features as tf
from trendlens.operators import ranking
from trendlens.plans import category_models as cm

TEXTS = [
    (1, "Bola bola GOL malam ini :fire:"),
    (2, "gol di malam hari"),
    (3, "musik lagu baru ini"),
    (4, "lagu lagu lagu"),
    (5, "a b c"),                       # no token of two characters
    (6, "Ünïcode ÜNÏCODE straße_1 ini"),
    (7, "bola di rumah"),
    (8, "Bola Musik"),
]


def py_tokens(text):
    return regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower())


def py_tfidf(rows, min_df, max_df):
    n = len(rows)
    df = Counter(t for _, text in rows for t in set(py_tokens(text)))
    vocab = sorted(t for t, c in df.items() if min_df * n <= c <= max_df * n)
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in vocab}
    weights = {}
    for i, text in rows:
        counts = Counter(t for t in py_tokens(text) if t in idf)
        raw = {t: c * idf[t] for t, c in counts.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        weights[i] = {t: v / norm for t, v in raw.items()} if norm else {}
    return vocab, idf, weights


@pytest.mark.parametrize("min_df,max_df", [(0.0, 1.0), (0.2, 0.7), (0.15, 0.5)])
def test_tfidf_matches_brute_force(spark, min_df, max_df):
    df = spark.createDataFrame(TEXTS, "id long, all_text string")
    fit = tf.fit_tfidf(df, min_df, max_df)
    vocab, idf, weights = py_tfidf(TEXTS, min_df, max_df)
    assert fit.terms == vocab
    got_idf = {r.term: r.idf for r in fit.vocabulary.collect()}
    assert got_idf == pytest.approx(idf)
    rows = tf.features_of(fit, df).select("id", vector_to_array("features").alias("w")).collect()
    for r in rows:
        expected = [weights[r.id].get(t, 0.0) for t in vocab]
        if not weights[r.id]:
            continue
        assert r.w == pytest.approx(expected)
    long = {(r.id, r.term): r.weight for r in tf.long_weights(fit, df, ["id"]).collect()}
    flat = {(i, t): w for i, ws in weights.items() for t, w in ws.items()}
    assert long == pytest.approx(flat)


def test_stratified_split_exact_sizes(spark):
    rows = [(i, "a" if i % 3 else "b") for i in range(1, 101)]
    df = spark.createDataFrame(rows, "id long, c string")
    split = ranking.split_stratified(df, "c", "id", 0.2, 11)
    dev = split.where(F.col("split") == "dev").groupBy("c").count().collect()
    assert sum(r["count"] for r in dev) == math.ceil(0.2 * 100)
    shares = {r.c: r["count"] for r in dev}
    assert shares == {"a": 13, "b": 7}
    again = ranking.split_stratified(df.repartition(7), "c", "id", 0.2, 11)
    assert sorted(map(tuple, split.select("id", "split").collect())) == sorted(
        map(tuple, again.select("id", "split").collect()))


def test_model_comparison_beats_majority_share(spark, sf01):
    report = cm.category_model_comparison_job(spark, sf01).collect()
    split = cm.split_stratified_job(spark, sf01)
    train_counts = {r.category_id: r["count"] for r in split.where(F.col("split") == "train")
                    .groupBy("category_id").count().collect()}
    largest = max(sorted(train_counts), key=lambda c: train_counts[c])
    dev = split.where(F.col("split") == "dev")
    n_dev = dev.count()
    floor = dev.where(F.col("category_id") == largest).count() / n_dev
    assert {r.model for r in report} == set(cm.MODEL_NAMES)
    for name in cm.MODEL_NAMES:
        rows = [r for r in report if r.model == name]
        acc = next(r for r in rows if r["class"] == "accuracy")
        assert acc.f1 >= floor
        per_class = [r for r in rows if r["class"] not in ("accuracy", "macro avg", "weighted avg")]
        assert sum(r.support for r in per_class) == n_dev


def test_prediction_shares_small_case(spark):
    import datetime as dt

    days = [dt.datetime(2022, 1, 3), dt.datetime(2022, 1, 31, 23), dt.datetime(2022, 2, 1)]
    scored = spark.createDataFrame([(days[0], 1), (days[1], 2), (days[1], 2), (days[2], 1)],
                                   "trending_time timestamp_ntz, predicted_category_id long")
    train = spark.createDataFrame([(1,), (1,), (1,), (2,), (5,)], "category_id long")
    rows = {(str(r.month), r.category_id): tuple(r)[2:] for r in cm.prediction_shares(scored, train).collect()}
    assert rows == {
        ("2022-01-01", 1): (3, 1, 1 / 3, 0.6), ("2022-01-01", 2): (3, 2, 2 / 3, 0.2), ("2022-01-01", 5): (3, 0, 0.0, 0.2),
        ("2022-02-01", 1): (1, 1, 1.0, 0.6), ("2022-02-01", 2): (1, 0, 0.0, 0.2), ("2022-02-01", 5): (1, 0, 0.0, 0.2)}


def test_saved_model_reports_and_predicts_as_before(spark, sf001):
    report = {(r.model, r["class"]): tuple(r)[2:] for r in cm.category_model_train_save_job(spark, sf001).collect()}
    reloaded = {c: v for (m, c), v in report.items() if m == "reloaded"}
    assert reloaded and reloaded == {c: v for (m, c), v in report.items() if m == "dev"}
    same = cm.model_save_load_job(spark, sf001).collect()
    assert same and all(r.before == r.after for r in same)
    listed = {r.parameter: (r.asked, r.loaded) for r in cm.category_model_parameters_job(spark, sf001).collect()}
    assert listed.pop("max_depth") == (50, 30)
    assert len(listed) == 6 and all(asked == loaded for asked, loaded in listed.values())


def test_scores_and_dense_table_cover_the_prepared_rows(spark, sf001):
    texts = {r.snapshot_id for r in cm.prepared_texts(spark, sf001).where("all_text is not null").collect()}
    scores = cm.category_model_score_job(spark, sf001).collect()
    assert {r.snapshot_id for r in scores} == texts and len(scores) == len(texts)
    assert all(r.predicted_category_id is not None for r in scores)
    weights = {(r.snapshot_id, r.term): r.weight for r in cm.tfidf_transform_job(spark, sf001).collect()}
    table = cm.tfidf_table_job(spark, sf001)
    terms = table.columns[2:]
    assert set(terms) == {t for _, t in weights}
    for r in table.collect():
        assert [r[t] for t in terms] == [weights.get((r.snapshot_id, t), 0.0) for t in terms]
