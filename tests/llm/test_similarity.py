from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlens.llm import embedding_dedup
from trendlens.llm.weighted_sampling import SAMPLES, likeness, weighted_fingerprints


def brute(rows, least):
    def usable(v, label):
        return label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    links = {i: set() for i, _, _ in rows}
    good = [(i, np.array(v, float), label) for i, v, label in rows if usable(v, label)]
    for n, (i, a, x) in enumerate(good):
        for j, b, y in good[n + 1:]:
            if x == y and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= least:
                links[i].add(j)
                links[j].add(i)
    root = {}
    for i in sorted(links):
        stack = [i] if i not in root else []
        while stack:
            n = stack.pop()
            if n not in root:
                root[n] = i
                stack.extend(links[n])
    return {i: (len(links[i]), root[i], root[i] == i) for i in links}


@pytest.mark.parametrize("block", [1500, 7])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 24))
    rows = []
    for i in range(260):
        v = centres[i % 12] + rng.normal(size=24) * rng.choice([0.01, 0.08, 0.2, 1.0])
        rows.append((i * 3, v.astype("f4").tolist(), int(i % 24 // 12)))
    rows += [(1000 + i, rows[5][1], rows[5][2]) for i in range(30)] + [(2000, [2 * x for x in rows[5][1]], rows[5][2])]
    # Made-up vectors that must link with nothing.
    rows += [(3000, None, 1), (3001, [], 1), (3002, [0.0] * 24, 1), (3003, [None] + [1.0] * 23, 1), (3004, [float("nan")] * 24, 1),
             (3005, rows[5][1], None), (3006, [float("inf")] * 24, 1), (3007, [1.0, 2.0], 1), (3008, [2.0, 4.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("links", F.lit("x"))
    found = embedding_dedup.near_duplicate_vectors(table, hashes=1).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == brute(rows, 0.98)
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_default_buckets_find_pairs_at_the_threshold(spark):
    # Made-up vectors: 1500 pairs just above the least cosine, among strangers.
    rng = np.random.default_rng(12)
    a, b = rng.normal(size=(2, 1500, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b *= np.sqrt(1 - 0.9801**2) / np.linalg.norm(b, axis=1, keepdims=True)
    both = np.concatenate([a, 0.9801 * a + b]).astype("f4")
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(both)], "vec_id long, embedding array<float>, label int")
    for hashes in (None, 6):
        found = embedding_dedup.near_duplicate_vectors(table, hashes=hashes).where("not kept").collect()
        assert all(r.vec_id == r.component_id + 1500 and r.n_links == 1 for r in found)
        assert len(found) >= 0.99 * 1500


def test_likeness_estimates_generalised_jaccard(spark, odd_docs):
    base = [f"w{i % 40}" for i in range(60)] + ["again", "and"] * 20
    texts = {0: base, 1: base[:50] + [f"n{i}" for i in range(50)], 2: base[:90] + ["end"] * 10, 3: [f"z{i}" for i in range(90)]}

    def weights(words):
        return Counter(zip(words, [*words[1:], None]))

    table = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    prints = {r.doc_id: r.fingerprint for r in weighted_fingerprints(table, 96).collect()}
    for i in (1, 2, 3):
        a, b = weights(texts[0]), weights(texts[i])
        pair = spark.createDataFrame([(prints[0], prints[i])], "a string, b string")
        got = pair.select(likeness(F.col("a"), F.col("b"), 96)).first()[0]
        assert got == pytest.approx(sum((a & b).values()) / sum((a | b).values()), abs=0.15)


def test_default_fingerprints_estimate_similarity_closely(spark):
    # Made-up texts: each pair shares the first part of its words, some of them repeated.
    rows, exact = [], []
    for i in range(300):
        shared = [f"s{i}x{j % 35}" for j in range(40)]
        a, b = ([*shared, *(f"{side}{i}x{j}" for j in range(40))] for side in "ab")
        pairs = [Counter(zip(words, [*words[1:], None])) for words in (a, b)]
        exact.append(sum((pairs[0] & pairs[1]).values()) / sum((pairs[0] | pairs[1]).values()))
        rows += [(i, "a", " ".join(a)), (i, "b", " ".join(b))]
    prints = weighted_fingerprints(spark.createDataFrame(rows, "pair int, side string, text string"))
    both = prints.groupBy("pair").pivot("side", ["a", "b"]).agg(F.first("fingerprint"))
    got = np.array([r[0] for r in both.orderBy("pair").select(likeness(F.col("a"), F.col("b"))).collect()])
    assert abs(got.mean() - np.mean(exact)) < 0.015
    assert np.sqrt(np.mean((got - exact) ** 2)) < 0.07


def test_equal_texts_share_a_fingerprint(spark, odd_docs):
    rows = weighted_fingerprints(odd_docs.select(F.monotonically_increasing_id().alias("row"), "text")).collect()
    assert len(rows) == odd_docs.count()
    assert Counter(r.fingerprint for r in rows)["f" * 4 * SAMPLES] == 3
    assert max(Counter(r.fingerprint for r in rows).values()) == 3
    assert weighted_fingerprints(odd_docs.select("doc_id", "text").limit(0)).count() == 0
