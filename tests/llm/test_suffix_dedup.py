import random
from collections import Counter

import pytest

from trendlens.llm import suffix_dedup


def expected(texts):
    """(removed, spans, kept) of each text by counting every string."""
    size = suffix_dedup.LENGTH
    count = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if count[t[i:i + size]] > 1:
                gone[i:i + size] = b"\x01" * size
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def planted_texts():
    """Made-up texts with shared passages around the length limit, copies, edits and periods."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdé ßé", k=rng.randint(1, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    shared = [prose(120)[:n] for n in (190, 198, 199, 200, 201, 260, 500)]
    texts = [prose(rng.randint(0, 200)) for _ in range(40)]
    texts += [prose(30) + rng.choice(shared) + prose(30) for _ in range(80)]
    texts += [texts[50], texts[50], texts[60][:-1], "x" + texts[60], "ab" * 300, "ab" * 250, "é" * 150, "z" * 199, "z" * 200, ""]
    long = prose(400)
    texts += [long, long.replace("a", "e", 3), long[:900] + "!" + long[900:], long[300:1500], shared[6] + prose(9) + shared[6]]
    return texts


@pytest.mark.parametrize("limit", [60_000, 3])
def test_every_recurring_string_goes(spark, monkeypatch, limit):
    monkeypatch.setattr(suffix_dedup, "GROUP_LIMIT", limit)
    texts = planted_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    rows = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs).collect()}
    for i, want in enumerate(expected([t.encode() for t in texts])):
        row = rows[i]
        assert (row.n_removed, row.n_spans, bytes(row.kept)) == want, i
        assert row.n_bytes == len(texts[i].encode())


def test_odd_rows(odd_docs):
    rows = suffix_dedup.remove_repeats(odd_docs).collect()
    texts = [(r.text or "").encode() for r in odd_docs.collect()]
    assert len(rows) == len(texts)
    assert sorted((r.n_removed, r.n_spans, bytes(r.kept)) for r in rows) == sorted(expected(texts))
    assert suffix_dedup.remove_repeats(odd_docs.limit(0)).count() == 0
