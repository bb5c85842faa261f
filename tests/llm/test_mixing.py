import re

import pytest
from pyspark.sql import functions as F

from trendlens.llm import mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_targets(sizes, share=1.5, repeats=2):
    """Hand out words by weight, again and again, until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: mixing.SOURCE_PLAN[i % 3][0] for i, s in enumerate(names)}
    fixed, total = {}, share * sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        left = total - sum(fixed.values())
        level = left / sum(weight[s] for s in free) if free else 0
        above = [s for s in free if weight[s] * level > repeats * sizes[s]]
        if not above:
            return fixed | {s: weight[s] * level for s in free}
        fixed |= {s: repeats * sizes[s] for s in above}


def check(docs, monkeypatch=None):
    rows = mixing.mix_sources(docs).collect()
    texts = docs.select("doc_id", "text", "source").collect()
    assert len(rows) == len(texts)
    sizes = {}
    for r in texts:
        sizes[r.source] = sizes.get(r.source, 0) + len(WORD.findall(r.text or ""))
    target = expected_targets(sizes)
    taken = {}
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source])
        assert 0 <= r.taken <= 2 * r.size and r.taken == sum(p.taken for p in r.passes)
        assert all(-1e-9 <= p.position <= 1 + 1e-9 for p in r.passes)
        taken[r.source] = taken.get(r.source, 0) + r.taken
    for source, words in taken.items():
        assert abs(words - target[source]) <= 1
    return rows


def test_odd_rows(odd_docs):
    check(odd_docs)


def test_every_source_meets_its_target_whatever_the_slots(spark, monkeypatch, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    once = check(docs)
    monkeypatch.setattr(mixing, "DOCS_PER_SLOT", 20)
    again = check(docs.repartition(5))
    key = lambda rows: sorted((r.doc_id, r.taken) for r in rows)
    assert key(once) == key(again)


def test_positions_follow_the_weight_schedule(spark):
    for ramp in (0.5, 0.0, -0.5):
        shares = [i / 10 for i in range(11)]
        rows = spark.createDataFrame([(s,) for s in shares], "u double")
        got = [r.t for r in rows.select(mixing.position_of(F.col("u"), F.lit(ramp)).alias("t")).collect()]
        assert [t + ramp * (t * t - t) for t in got] == pytest.approx(shares)
        assert got == sorted(got)


def test_empty_table(odd_docs):
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0
