"""Survival, thresholds and risk reasons of churn, on rows made up here and on the tables."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from trendlens.operators.survival import survival_curve
from trendlens.plans import churn as ch
from trendlens.plans.reference_sql import reference_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survival_matches_reference_sql(spark, data_root, folder):
    base = str(data_root / folder)
    assert_same_rows(ch.churn_survival_curve_job(spark, base), base, reference_sql("churn_survival_curve"))


def test_survival_small_case(spark):
    rows = [("a", 1, True), ("a", 1, False), ("a", 3, False), ("a", 4, True), ("b", 0, False)]
    found = survival_curve(spark.createDataFrame(rows, "g string, t long, left boolean"), "g", "t", F.col("left"))
    assert {(r.g, r.t): tuple(r)[2:] for r in found.collect()} == {
        ("a", 1): (4, 1, 0.75), ("a", 3): (2, 0, 0.75), ("a", 4): (1, 1, 0.0), ("b", 0): (1, 0, 1.0)}


def test_threshold_curve_agrees_with_the_backtest(spark, sf01):
    months = ch.churn_monthly_backtest_job(spark, sf01).collect()
    curve = {r.threshold: r for r in ch.churn_threshold_curve_job(spark, sf01).collect()}
    rows, churned = sum(r.test_rows for r in months), sum(r.churned for r in months)
    assert (curve[0].flagged, curve[0].caught, curve[0].recall) == (rows, churned, 1.0)
    half = curve[50]
    right = half.caught + (rows - half.flagged) - (churned - half.caught)
    assert right == round(sum(r.accuracy * r.test_rows for r in months))


def test_reasons_add_up_to_the_saved_models_score(spark, sf01):
    run = ch.train_churn_model(spark, sf01)
    model = ch.ChurnModel.load(spark, run.folder)
    scored = ch.score_customers(model, ch.latest_per_key(ch._churn(spark, sf01), "customerID", "UpdatedAt"))
    customers = {r.customerID: r for r in scored.collect()}
    reasons = defaultdict(list)
    for r in ch.risk_reasons(model, scored).collect():
        reasons[r.customerID].append(r)
    assert set(reasons) == set(customers) and len(customers) > 100
    train = ch.complete_rows(run.split.where("split = 'train'")).select(*ch.FEATURES).toPandas().astype(float)
    weights = dict(zip(ch.FEATURES, model.model.stages[-1].coefficients.toArray()))
    for customer, own in reasons.items():
        own.sort(key=lambda r: r.reason_rank)
        assert [r.reason_rank for r in own] == list(range(1, 11))
        assert own == sorted(own, key=lambda r: (-r.effect, r.feature))
        score = own[0].base + sum(r.effect for r in own)
        assert 1 / (1 + math.exp(-score)) == pytest.approx(customers[customer].p_churn, abs=1e-9)
        for r in own:
            moved = weights[r.feature] * (float(customers[customer][r.feature]) - train[r.feature].mean())
            assert r.effect == pytest.approx(moved, abs=1e-9)
