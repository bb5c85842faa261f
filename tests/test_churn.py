import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from trendlens.plans import churn as ch
from trendlens.plans.reference_sql import reference_sql

JOBS = {
    "churn_table_shape": ch.churn_table_shape_job,
    "customer_count_distinct": ch.customer_count_distinct_job,
    "churn_value_counts": ch.churn_value_counts_job,
    "churn_class_shares": ch.churn_class_shares_job,
    "churn_filter_class": ch.churn_filter_class_job,
    "churn_drop_columns": ch.churn_drop_columns_job,
    "churn_category_class_counts": ch.churn_category_class_counts_job,
    "churn_class_histogram": ch.churn_class_histogram_job,
    "churn_label_encode": ch.churn_label_encode_job,
    "churn_describe": ch.churn_describe_job,
    "churn_ingest_validate": ch.churn_ingest_validate_job,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, folder, name):
    base = str(data_root / folder)
    assert_same_rows(JOBS[name](spark, base), base, reference_sql(name))


def test_value_counts_order(spark, sf01):
    rows = ch.churn_value_counts_job(spark, sf01).collect()
    keys = [(-r.rows, r.Churn) for r in rows]
    assert keys == sorted(keys)


def test_histogram_small_cases(spark):
    from trendlens.operators.profile import class_histogram

    df = spark.createDataFrame([("Yes", float(v)) for v in (0, 5, 10, 15, 20)], "Churn string, x double")
    rows = class_histogram(df, "Churn", ["x"], classes=["Yes"], bins=4).orderBy("bin").collect()
    assert [r.rows for r in rows] == [1, 1, 1, 2]
    df = spark.createDataFrame([("Yes", 3.0), ("Yes", 3.0)], "Churn string, x double")
    rows = class_histogram(df, "Churn", ["x"], classes=["Yes"], bins=2).orderBy("bin").collect()
    assert [(r.bin_low, r.bin_high, r.rows) for r in rows] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_describe_small_case(spark):
    from trendlens.operators.profile import describe

    r = describe(spark.createDataFrame([(1,), (2,), (3,), (4,)], "x long")).collect()[0]
    assert r.mean == 2.5 and abs(r.std - 1.290994) < 1e-6
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 3.25)


def test_label_codes_small_case(spark):
    from trendlens.operators.encoding import apply_codes, fit_codes

    df = spark.createDataFrame([("Yes", 1), ("No", 10), ("Yes", 2), (None, None)], "s string, n long")
    codes = fit_codes(df, ["s", "n"])
    out = apply_codes(df, codes).collect()
    assert [(r.s, r.n) for r in out] == [(1, 0), (0, 2), (1, 1), (None, None)] or \
        sorted([(r.s, r.n) for r in out], key=str) == sorted([(1, 0), (0, 2), (1, 1), (None, None)], key=str)


def test_codes_follow_code_points_and_numbers(spark, monkeypatch):
    from trendlens.operators import encoding

    # Made-up values: shared first bytes, code points beyond 16 bits, long numbers next to each other.
    texts = ["", "prefix-b", "prefix-a", "prefix", "\uffee", "\U0001f600", "é", "Z", "a"]
    numbers = [2**60 + 1, 2**60, -5, 10, 9, 0, 1, 2, 3]
    df = spark.createDataFrame(list(zip(texts, numbers)) * 2, "s string, n long")
    for bound in (50, 0):
        monkeypatch.setattr(encoding, "VALUES_IN_EXPRESSION", bound)
        coded = df.select("*", F.col("s").alias("s2")).select("s2", "s", "n", F.col("n").alias("n2"))
        out = encoding.apply_codes(coded, encoding.fit_codes(df, ["s", "n"])).collect()
        assert [(sorted(texts).index(r.s2), sorted(numbers).index(r.n2)) for r in out] == [(r.s, r.n) for r in out]


def test_encoding_takes_few_jobs(spark, sf01):
    spark.sparkContext.setJobGroup("encoding", "")
    ch.churn_label_encode_job(spark, sf01).write.format("noop").mode("overwrite").save()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("encoding")) <= 15


def test_split_shares_are_reported(spark, sf01):
    split = ch.split_churn(spark, ch.encode_churn(spark, ch._churn(spark, sf01)).encoded)
    counts = {}
    for r in split.rows.where("Churn is not null").collect():
        counts[r.split, r.Churn] = counts.get((r.split, r.Churn), 0) + 1
    sizes = {s: sum(n for (t, _), n in counts.items() if t == s) for s in ("train", "test")}
    assert {(r.split, r.Churn): (r.rows, r.share) for r in split.shares.collect()} == {
        k: (n, pytest.approx(n / sizes[k[0]])) for k, n in counts.items()}


def test_model_keeps_its_encoders(spark, sf01):
    run = ch.train_churn_model(spark, sf01)
    loaded = ch.ChurnModel.load(spark, run.folder)
    codes = {(r.column_name, r.value): r.code for r in loaded.codes.collect()}
    assert codes["Churn", "Yes"] == 1 and codes["Churn", "No"] == 0
    assert {c for c, _ in codes} == set(ch.TEXT_COLUMNS)


def test_head_features_and_boosting(spark, sf01):
    churn = ch._churn(spark, sf01)
    head = ch.churn_head_job(spark, sf01)
    assert head.count() == 5 and head.exceptAll(churn).count() == 0
    features = ch.churn_assemble_features_job(spark, sf01).collect()
    encoded = ch.churn_label_encode_job(spark, sf01).na.drop().collect()
    assert sorted((r.features, r.label) for r in features) == sorted(
        ([float(r[c]) for c in ch.FEATURES], r.Churn) for r in encoded)
    split = ch.complete_rows(ch.split_churn(spark, ch.encode_churn(spark, churn).encoded).rows)
    test = split.where("split = 'test'")
    scored = ch.churn_gradient_boosting_job(spark, sf01)
    key = ["customerID", "UpdatedAt"]
    assert scored.select(*key).exceptAll(test.select(*key)).count() == 0 and scored.count() == test.count()
    rows = scored.collect()
    assert all(r.prediction == (r.p_churn > 0.5) for r in rows)
    right = sum(r.prediction == r.label for r in rows) / len(rows)
    assert right >= max(sum(r.label == c for r in rows) for c in (0, 1)) / len(rows) - 0.1


def test_approximate_quartiles_are_near_the_exact_ranks(spark, sf01):
    rows = {r.column_name: r for r in ch.approx_churn_quartiles_job(spark, sf01).collect()}
    assert set(rows) == {"tenure", "MonthlyCharges", "TotalCharges"}
    for name, r in rows.items():
        values = np.array([x[0] for x in ch._churn(spark, sf01).select(name).dropna().collect()], float)
        for share, found in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            low, high = np.mean(values < found), np.mean(values <= found)
            assert low - 0.01 <= share <= high + 0.01


def test_drop_unknown_column_is_error(spark, sf001):
    from trendlens.operators.profile import drop_columns
    from trendlens.sources.tables import Tables

    with pytest.raises(ValueError):
        drop_columns(Tables(spark, sf001).churn_customers, ["no_such_column"])


def test_split_random_exact_and_repartition_independent(spark, sf01):
    from trendlens.operators.ranking import split_random

    enc = ch.encode_churn(spark, ch._churn(spark, sf01)).encoded
    n = enc.count()
    a = split_random(enc, 0.3, 42)
    b = split_random(enc.repartition(7), 0.3, 42, rows_per_bucket=50, chunk_rows=1)
    ra = sorted(map(tuple, a.collect()), key=str)
    rb = sorted(map(tuple, b.collect()), key=str)
    assert len(ra) == n and ra == rb
    assert sum(1 for r in ra if r[-1] == "test") == math.ceil(0.3 * n)
    shares = ch.split_class_shares(a).collect()
    assert {r.split for r in shares} == {"train", "test"}


def test_logistic_matches_numpy_optimum(spark, sf01):
    run = ch.train_churn_model(spark, sf01)
    train = ch.complete_rows(run.split.where(F.col("split") == "train")).select(*ch.FEATURES, "Churn")
    data = np.array([[float(v) for v in r] for r in train.collect()])
    X, y = data[:, :-1], data[:, -1]
    Xb = np.hstack([np.ones((len(X), 1)), X])
    w = np.zeros(Xb.shape[1])
    reg = np.eye(Xb.shape[1])
    reg[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xb @ w))
        grad = Xb.T @ (p - y) + reg @ w
        hess = Xb.T @ (Xb * (p * (1 - p))[:, None]) + reg
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    lr = run.model.model.stages[-1]
    got = np.concatenate([[lr.intercept], lr.coefficients.toArray()])
    assert np.allclose(got, w, rtol=1e-3, atol=1e-6), (got, w)


def test_report_and_scoring(spark, sf01):
    report = {(r.split, r["class"]): r for r in ch.churn_model_train_report_job(spark, sf01).collect()}
    test_acc = report[("test", "accuracy")].f1
    split = ch.split_churn(spark, ch.encode_churn(spark, ch._churn(spark, sf01)).encoded).rows
    rows = ch.complete_rows(split)
    train = rows.where("split = 'train'")
    major = train.groupBy("Churn").count().orderBy(F.desc("count")).first()["Churn"]
    test = rows.where("split = 'test'")
    share = test.where(F.col("Churn") == major).count() / test.count()
    assert test_acc >= share
    assert report[("test", "accuracy")].support == test.count()
    scores = ch.churn_model_score_job(spark, sf01)
    n_customers = ch._churn(spark, sf01).select("customerID").distinct().count()
    assert scores.count() == n_customers == scores.select("customerID").distinct().count()
    for r in scores.collect():
        if r.p_churn is None:
            assert r.predicted is None
        else:
            assert r.predicted == ("Yes" if r.p_churn > 0.5 else "No")


def test_latest_upsert_idempotent_and_resumable(spark, sf01):
    from trendlens.operators.upsert import LatestStateTable
    from trendlens.session import new_folder
    from trendlens.sources.tables import CHURN_SCHEMA

    churn = ch._churn(spark, sf01)
    months = [r[0] for r in churn.select("UpdatedAt").distinct().orderBy("UpdatedAt").collect()]
    path = new_folder(spark, "test-latest")
    first = LatestStateTable(spark, path, "customerID", "UpdatedAt", CHURN_SCHEMA)
    first.merge_all(churn, "UpdatedAt", months[:1])
    # a new handle on the same folder resumes where the first stopped
    second = LatestStateTable(spark, path, "customerID", "UpdatedAt", CHURN_SCHEMA)
    second.merge_all(churn, "UpdatedAt", months)
    assert not second.merge(churn.where(F.col("UpdatedAt") == months[0]), str(months[0]))
    result = second.read()
    job = ch.churn_latest_upsert_job(spark, sf01)
    assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, job.collect()), key=str)
    latest = churn.groupBy("customerID").agg(F.max("UpdatedAt").alias("m"))
    check = result.join(latest, "customerID")
    assert check.where("UpdatedAt <> m").count() == 0
    assert result.count() == churn.select("customerID").distinct().count()
