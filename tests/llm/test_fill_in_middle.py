import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trendlens.llm import fill_in_middle as fim

SPACE = "\x20\x09-\x0D"
UNITS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


def brute(doc_id, text):
    """The whole result of one document from its plain definition."""
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, change, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or change % 100 >= 50:
        return n, "plain", None, None, text
    low, high = sorted((first % (n + 1), second % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if order % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts():
    rng = np.random.default_rng(3)
    words = ["a", "é", "日本", "word", "<", "<S", "P>", "x" * 40, "\x1f", "\x85", " "]
    spaces = [" ", "  ", "\n", "\t\r\n", "\v\f"]
    shared = "".join(rng.choice(words) + rng.choice(spaces) for _ in range(2000))
    texts = []
    for i in range(300):
        own = "".join(rng.choice(words) + rng.choice(spaces) for _ in range(int(rng.integers(0, 60))))
        texts.append([own, own + shared, " " + own.strip(), shared + own][i % 4])
    return texts + ["zz" * 5000, " " * 9000, "ab " * 70_000, "<M> stays plain"] * 4


def test_documents_match_the_plain_definition(spark, odd_docs):
    texts = made_up_texts()
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("output", F.lit(1))
    rows = fim.fill_in_middle(table).withColumn("back", fim.original_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "spm", "psm"}
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == brute(r.doc_id, texts[r.doc_id])
        assert r.back == texts[r.doc_id]

    odd = odd_docs.select("*", F.lit(None).alias("n")).unionByName(
        odd_docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")).withColumn("n", F.lit(None)))
    found = sorted(map(str, fim.fill_in_middle(odd).select("n", "form", "prefix_chars", "middle_chars", "output").collect()))
    want = [spark.createDataFrame([brute(r.doc_id, r.text)], "n long, form string, prefix_chars long, middle_chars long, "
                                  "output string").first() for r in odd.select("doc_id", "text").collect()]
    assert found == sorted(map(str, want))
    assert fim.fill_in_middle(odd.limit(0)).count() == 0


def test_shared_passages_share_chunks():
    rng = np.random.default_rng(5)
    passage = bytes(rng.integers(97, 123, 40_000, dtype=np.uint8)).decode()
    texts = pa.array([f"{i} " * i + passage for i in range(20)])
    cache = fim.ChunkCache()
    assert len(list(fim.rearranged(list(range(20)), texts, cache))) == 20
    assert cache.held < 3 * len(passage)


@pytest.mark.parametrize("limit", [0, 5000])
def test_a_full_cache_changes_nothing(limit):
    texts = [t for t in made_up_texts() if len(t) < 50_000]
    small = list(fim.rearranged(list(range(len(texts))), pa.array(texts), fim.ChunkCache(limit)))
    assert small == list(fim.rearranged(list(range(len(texts))), pa.array(texts), fim.ChunkCache()))
