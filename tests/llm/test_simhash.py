import re

import pytest
import xxhash

from trendlens.llm import simhash
from trendlens.llm.components import connected_components


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprints_and_groups_match_all_pairs(spark, odd_docs, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(odd_docs.where("doc_id <> 3").selectExpr("doc_id + 100000", "text"))
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    expected = {r.doc_id: brute_fingerprint(r.text) for r in docs.collect()}
    assert {i: r.fingerprint % (1 << 64) for i, r in rows.items()} == expected
    ids = sorted(expected)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if (expected[a] ^ expected[b]).bit_count() <= 2]
    assert {i: r.component_id for i, r in rows.items()} == groups(links, ids)


def test_ball_links_connect_planted_neighbours(spark):
    # Made-up fingerprints: a centre, its one- and two-bit neighbours, and one three bits away.
    values = [0, 1, 3, 1 << 62, (1 << 40) | (1 << 41) | (1 << 42), -(1 << 63)]
    links = simhash.ball_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2).collect()
    found = groups([(r.a, r.b) for r in links], values)
    assert len({found[v] for v in (0, 1, 3, 1 << 62, -(1 << 63))}) == 1
    assert found[values[4]] == values[4]
    with pytest.raises(ValueError):
        simhash.ball_links(spark.range(1).selectExpr("id fingerprint"), 3)


def test_components_of_paths_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(200, 201), (201, 202), (202, 200)]
    links += [(7, 7), (None, 3), (300, 299)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert {r.node: r.component for r in rows} == groups(real, {n for link in real for n in link})
    assert len(rows) == len({r.node for r in rows})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_table(odd_docs):
    assert simhash.near_duplicate_groups(odd_docs.limit(0)).count() == 0
