"""Keywords, similar texts and split sizes, on texts made up here and on the tables."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from trendlens.ml import text_features as tf
from trendlens.ml.keywords import class_keywords
from trendlens.ml.similar_texts import similar_texts
from trendlens.plans import category_models as cm
from trendlens.plans import text_studies as ts


def test_keywords_match_a_plain_count(spark):
    texts = [(1, ["gol", "bola", "gol"]), (1, ["gol"]), (2, ["lagu", "bola"]), (2, []), (3, ["lagu"]), (None, ["gol"])]
    known = [(c, set(words)) for c, words in texts if c is not None]
    n, want = len(known), {}
    for c, w in {(c, w) for c, words in known for w in words}:
        a = sum(k == c and w in words for k, words in known)
        b = sum(k == c and w not in words for k, words in known)
        other = sum(k != c and w in words for k, words in known)
        d = n - a - b - other
        lean, spread = a * d - b * other, (a + b) * (other + d) * (a + other) * (b + d)
        want[c, w] = (a, a + other, pytest.approx(n * lean * abs(lean) / spread if spread else 0.0))
    found = class_keywords(spark.createDataFrame(texts, "c long, tokens array<string>"), "c").collect()
    assert {(r.c, r.word): (r.texts, r.texts_all, r.score) for r in found} == want
    one = class_keywords(spark.createDataFrame([(1, ["a"])], "c long, tokens array<string>"), "c").collect()
    assert [tuple(r) for r in one] == [(1, "a", 1, 1, 0.0)]


def made_up_texts(n, seed):
    """Texts of a few themes, with some exact copies, one text on every tenth row, and texts without words."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        theme = int(rng.integers(0, 12))
        own = [f"w{theme}x{k}" for k in rng.integers(0, 14, 10)]
        rows.append((i * 3 + 1, " ".join(own + [f"all{k}" for k in rng.integers(0, 40, 6)])))
    for i in range(0, n, 10):
        rows[i] = (rows[i][0], "the same words everywhere")
    rows[5], rows[6], rows[7] = (rows[5][0], ""), (rows[6][0], rows[8][1]), (rows[7][0], "a b")
    return rows


@pytest.mark.parametrize("max_group", [2000, 60])
def test_similar_texts_match_all_pairs(spark, max_group):
    rows = made_up_texts(900, 4)
    df = spark.createDataFrame(rows, "id long, all_text string").repartition(5)
    fit = tf.fit_tfidf(df, 0.0, 1.0)
    features = tf.features_of(fit, df).select("id", "features")
    dense = {r.id: r.features.toArray() for r in features.collect()}
    found = defaultdict(dict)
    for r in similar_texts(features, len(fit.terms), "id", max_group=max_group).collect():
        found[r.id][r.rank] = (r.similar_id, r.similarity)
        assert r.similarity == pytest.approx(dense[r.id] @ dense[r.similar_id], abs=1e-9)
    ids = sorted(dense)
    weights = np.array([dense[i] for i in ids])
    likeness = np.round(weights @ weights.T, 12)
    due = good = same = 0
    for i, row in zip(ids, likeness):
        best = sorted((-s, o) for s, o in zip(row, ids) if o != i and s > 0)[:5]
        own = found.get(i, {})
        assert len({o for o, _ in own.values()} - {i}) == len(own) and sorted(own) == list(range(1, len(own) + 1))
        for rank, (s, other) in enumerate(best, 1):
            due += 1
            good += rank in own and own[rank][1] >= -0.9 * s
            same += own.get(rank, (None,))[0] == other
    assert good >= 0.99 * due and same >= (0.99 if max_group == 2000 else 0.6) * due
    # Copies list the smallest ids among each other.
    assert [found[1][k] for k in range(1, 6)] == [(31, 1.0), (61, 1.0), (91, 1.0), (121, 1.0), (151, 1.0)]


def test_few_and_no_texts(spark):
    for texts, want in (([], []), ([(1, "aa bb")], []), ([(1, "aa bb"), (2, "bb aa")], [(1, 1, 2, 1.0), (2, 1, 1, 1.0)])):
        df = spark.createDataFrame(texts, "id long, all_text string")
        fit = tf.fit_tfidf(spark.createDataFrame([(1, "aa bb")], "id long, all_text string"), 0.0, 1.0)
        found = similar_texts(tf.features_of(fit, df).select("id", "features"), 2, "id")
        assert sorted(tuple(r) for r in found.collect()) == want


def test_similar_videos_are_in_order(spark, sf01):
    rows = ts.similar_videos_job(spark, sf01).collect()
    lists = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["rank"]):
        lists[r.snapshot_id].append((-r.similarity, r.similar_id))
    assert len(lists) > 50 and all(own == sorted(own) and len(own) == 5 for own in lists.values())


def test_category_keywords_add_up(spark, sf01):
    rows, whole = ts.category_keywords_job(spark, sf01).collect(), {}
    texts = Counter()
    for r in rows:
        texts[r.word] += r.texts
        whole[r.word] = r.texts_all
    assert texts == whole and len(rows) > 100


def test_split_sizes_match_the_splits(spark, data_root, sf01):
    found = {(r.task, r.split): (r.rows, r.features) for r in ts.split_feature_sizes_job(spark, sf01).collect()}
    data = cm.text_data(spark, sf01)
    split = Counter(r.split for r in data.split.select("split").collect())
    n = spark.read.parquet(f"{sf01}/churn_customers.parquet").count()
    assert found == {
        ("category", "train"): (split["train"], len(data.fit.terms)), ("category", "dev"): (split["dev"], len(data.fit.terms)),
        ("churn", "train"): (n - -(-3 * n // 10), 10), ("churn", "test"): (-(-3 * n // 10), 10)}
