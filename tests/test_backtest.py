import numpy as np
import pytest

from trendlens.plans import churn as ch

ROWS = "at long, label double, features array<double>"


def separate_fit(features, labels):
    """Penalised logistic regression of one cut-off by many small Newton steps."""
    x = np.column_stack([np.ones(len(features)), features])
    w, penalty = np.zeros(x.shape[1]), np.r_[0.0, np.ones(x.shape[1] - 1)]
    for _ in range(400):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        curve = x.T @ (x * (p * (1 - p))[:, None]) + np.diag(penalty) + 1e-12 * np.eye(len(w))
        w -= 0.3 * np.linalg.solve(curve, x.T @ (p - labels) + penalty * w)
    return w


def brute(rows):
    out = {}
    at, label = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    features = np.array([r[2] for r in rows])
    for month in sorted(set(at)):
        train, test = at < month, at == month
        if len(set(label[train])) < 2:
            continue
        w = separate_fit(features[train], label[train])
        p = 1 / (1 + np.exp(-(w[0] + features[test] @ w[1:])))
        y = label[test]
        loss = -np.log(np.where(y == 1, p, 1 - p)).mean()
        out[month] = (train.sum(), test.sum(), y.sum(), p.sum(), loss, np.mean((p > 0.5) == (y == 1)))
    return out


def found(spark, rows):
    result = ch.backtest_by_month(spark.createDataFrame(rows, ROWS).repartition(4)).collect()
    return {r.month: tuple(r)[1:] for r in result}


def test_months_match_separate_fits(spark):
    rng = np.random.default_rng(7)
    scale = np.array([1, 1, 1, 1, 1, 1, 1, 30, 60, 2000.0])
    rows = []
    for i in range(500):
        x = rng.random(10) * scale
        y = float(rng.random() < 1 / (1 + np.exp(x[7] / 10 - 1.5)))
        rows.append((202101 + i % 6 if i > 3 else 202012, y if i > 3 else 0.0, x.tolist()))
    want, got = brute(rows), found(spark, rows)
    assert set(got) == set(want) and 202101 not in got and 202012 not in got
    for month in want:
        assert got[month] == pytest.approx(want[month], rel=1e-5)
    # Later rows change nothing for a month.
    earlier = found(spark, [r for r in rows if r[0] <= 202104])
    assert earlier == {m: pytest.approx(got[m], rel=1e-7) for m in earlier} and len(earlier) == 3


def test_separable_rows_and_no_rows(spark):
    rows = [(1, float(i % 2), [float(i % 2) * 5000] + [0.0] * 9) for i in range(20)] + [(2, 1.0, [5000.0] + [1.0] * 9)]
    got = found(spark, rows)
    assert got == {2: pytest.approx(brute(rows)[2], rel=1e-3, abs=1e-6)}
    assert found(spark, [(1, 1.0, [0.0] * 10)]) == {}


def test_backtest_of_the_churn_table(spark, sf01):
    rows = ch.churn_monthly_backtest_job(spark, sf01).collect()
    churn = ch._churn(spark, sf01).where("Churn in ('Yes', 'No')").na.drop(subset=list(ch.FEATURES)).select("UpdatedAt", "Churn").collect()
    for r in rows:
        assert r.train_rows == sum(c.UpdatedAt < r.month for c in churn)
        assert (r.test_rows, r.churned) == (sum(c.UpdatedAt == r.month for c in churn),
                                            sum(c.UpdatedAt == r.month and c.Churn == "Yes" for c in churn))
    assert len(rows) > 3
