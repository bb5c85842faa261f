import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from trendlens.functions import emoji as em
from trendlens.functions import language as lg
from trendlens.plans import text_prep as tp


def py_ngrams(text, max_chars=None):
    t = text.lower()
    if max_chars is not None:
        t = t[:max_chars]
    out = []
    for w in regex.findall(r"\p{L}+", t):
        for n in (1, 2, 3):
            out += [w[i:i + n] for i in range(len(w) - n + 1)]
    return out


def py_profile(rows):
    counts = defaultdict(Counter)
    for text, lang in rows:
        if text is None:
            continue
        counts[lang.strip().lower()].update(py_ngrams(text))
    grams = set().union(*counts.values()) if counts else set()
    V = Counter(len(g) for g in grams)
    N = {(L, n): sum(c for g, c in cs.items() if len(g) == n) for L, cs in counts.items() for n in (1, 2, 3)}
    return {(L, g): math.log((counts[L][g] + 1) / (N[(L, len(g))] + V[len(g)])) for L in counts for g in grams}


def py_detect(text, profile, langs):
    if text is None:
        return None
    grams = [g for g in py_ngrams(text, 500) if (langs[0], g) in profile]
    if not grams:
        return None
    scores = {L: round(sum(profile[(L, g)] for g in grams), 9) for L in langs}
    return min(langs, key=lambda L: (-scores[L], L))


def py_demojize(text, entries):
    if text is None:
        return None
    by_first = defaultdict(list)
    for e, name in entries:
        by_first[e[0]].append((e, name))
    for v in by_first.values():
        v.sort(key=lambda x: -len(x[0]))
    out, i = [], 0
    while i < len(text):
        for e, name in by_first.get(text[i], ()):
            if text.startswith(e, i):
                out.append(f" {name} ")
                i += len(e)
                break
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


@pytest.fixture(scope="module")
def odd(data_root):
    return str(data_root / "odd")


def _rows(base, name, cols):
    return pq.read_table(f"{base}/{name}.parquet", columns=cols).to_pylist()


def test_profile_matches_python(spark, odd):
    texts = _rows(odd, "language_texts", ["text", "lang"])
    expected = py_profile([(r["text"], r["lang"]) for r in texts])
    got = {(r.lang, r.ngram): r.log_prob for r in tp.language_profile_fit_job(spark, odd).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-9


def test_detection_matches_python(spark, odd):
    texts = _rows(odd, "language_texts", ["text", "lang"])
    profile = py_profile([(r["text"], r["lang"]) for r in texts])
    langs = sorted({L for L, _ in profile})
    snaps = {r["snapshot_id"]: r for r in _rows(odd, "video_trending", ["snapshot_id", "title", "description"])}
    got = {r.snapshot_id: (r.title_lang, r.desc_lang) for r in tp.detect_language_job(spark, odd).collect()}
    assert set(got) == set(snaps)
    cache = {}
    mismatches = 0
    for sid, r in snaps.items():
        want = tuple(cache.setdefault(t, py_detect(t, profile, langs)) for t in (r["title"], r["description"]))
        mismatches += got[sid] != want
    assert mismatches == 0


def test_undetectable_texts_get_null(spark, odd):
    from trendlens.sources.tables import Tables

    profile = tp.store_profile(spark, Tables(spark, odd).language_texts)
    df = spark.createDataFrame([(1, None), (2, ""), (3, "123"), (4, "🔥")], "id long, t string")
    out = lg.tag_language(df, "t", profile, "lang").collect()
    assert sorted(r.id for r in out) == [1, 2, 3, 4]
    assert all(r.lang is None for r in out)


def test_texts_are_tagged_where_they_are_read(spark, odd, monkeypatch):
    """No text is shuffled, and profiles too large for arrays give the same tags."""
    from trendlens.sources.tables import Tables

    t = Tables(spark, odd)
    profile = tp.store_profile(spark, t.language_texts)
    texts = t.video_trending.select("snapshot_id", "title", "description")
    tagged = tp.tag_title_and_description(texts, profile)
    assert "Exchange" not in tagged._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(lg, "MAX_LETTERS", 3)
    joined = tp.tag_title_and_description(texts, profile)
    assert "Exchange" in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, tagged.collect())) == sorted(map(str, joined.collect()))


def test_emoji_and_demojize_match_python(spark, odd):
    entries = [(r["emoji"], r["name"]) for r in _rows(odd, "emoji_dictionary", ["emoji", "name"])]
    p = tp.prepare(spark, odd)
    first = {r.snapshot_id: r for r in p.first.collect()}
    matches = {(r.snapshot_id, r.field, r.emoji) for r in tp.all_matches(p).collect()}
    want = set()
    for sid, r in first.items():
        for field, text in (("title", r.title), ("description", r.description)):
            if text is not None:
                want |= {(sid, field, e) for e, _ in entries if e in text}
    assert matches == want
    demo = {r.snapshot_id: (r.title_emoji, r.desc_emoji) for r in tp.demojized(p).collect()}
    for sid, r in first.items():
        assert demo[sid] == (py_demojize(r.title, entries), py_demojize(r.description, entries))


def test_small_emoji_cases(spark):
    # dictionary rows made up for the test
    d = spark.createDataFrame([("🔥", ":fire:"), ("😂", ":face_with_tears_of_joy:"), ("👍", ":thumbs_up:"),
                               ("👍🏽", ":thumbs_up_medium_skin_tone:")], "emoji string, name string")
    x = spark.createDataFrame([(1, "a🔥😂🔥"), (2, "b👍🏽"), (3, "c"), (4, "a🔥b👍🏽c")], "id long, t string")
    found = em.find_emoji(x.where("id < 4"), ["id"], "t", d)
    assert found.count() == 4 and found.select("id").distinct().count() == 2
    out = {r.id: r.out for r in em.demojize(x, ["id"], "t", d, "out").collect()}
    assert out[4] == "a :fire: b :thumbs_up_medium_skin_tone: c"


def test_keep_first_per_title(spark, odd):
    p = tp.prepare(spark, odd)
    target = tp.rows_in_language(spark, odd).select("snapshot_id", "title").collect()
    want = {}
    for r in target:
        if r.title not in want or r.snapshot_id < want[r.title]:
            want[r.title] = r.snapshot_id
    got = [r.snapshot_id for r in p.first.collect()]
    assert sorted(got) == sorted(want.values())


def test_row_index_is_dense(spark, odd):
    rows = tp.row_index_job(spark, odd).collect()
    order = sorted(rows, key=lambda r: r.snapshot_id)
    assert [r.row_index for r in order] == list(range(len(rows)))


def test_row_index_many_buckets(spark):
    from trendlens.operators.ranking import row_index

    df = spark.range(0, 5000).selectExpr("id * 7 % 5003 AS k")
    rows = row_index(df, "k", rows_per_bucket=300).collect()
    assert sorted((r.k, r.row_index) for r in rows) == [(k, i) for i, k in enumerate(sorted(r.k for r in rows))]


def test_sample_is_exact_and_stable(spark, odd):
    a = tp.sample_snapshots_job(spark, odd)
    ids = sorted(r.snapshot_id for r in a.collect())
    assert len(ids) == 10
    from trendlens.operators import ranking
    from trendlens.operators import trending as tr
    from trendlens.sources.tables import Tables

    base = tr.second_half_snapshots(Tables(spark, odd).video_trending).repartition(13)
    again = sorted(r.snapshot_id for r in ranking.sample_n(base, 10, 11, "snapshot_id").collect())
    assert ids == again


def test_category_lookup_last_wins(spark):
    from trendlens.sources import documents
    from trendlens.sources.tables import CATEGORY_DOCS_SCHEMA

    def item(i, t):
        return ("k", "e", i, ("c", t, True))

    docs = spark.createDataFrame(
        [(1, "k", "e", "ID", [item("1", "A"), item("2", None), item("1", "B")])], CATEGORY_DOCS_SCHEMA
    )
    got = {r.category_id: r.title for r in documents.category_lookup(docs).collect()}
    assert got == {"1": "B", "2": None}


def test_category_json_round_trip(spark, sf001, tmp_path):
    from trendlens.sources import documents
    from trendlens.sources.tables import Tables

    docs = Tables(spark, sf001).category_docs
    docs.coalesce(1).write.json(str(tmp_path / "docs"))
    back = documents.read_category_json(spark, str(tmp_path / "docs"))
    assert sorted(map(str, documents.category_items(back).collect())) == \
        sorted(map(str, documents.category_items(docs).collect()))


# The text jobs on small tables, against the same steps in plain Python.

@pytest.fixture(scope="module")
def plain(odd):
    """Second-half snapshots with language tags, the first Indonesian row of each title, and the emoji dictionary."""
    profile = py_profile([(r["text"], r["lang"]) for r in _rows(odd, "language_texts", ["text", "lang"])])
    langs = sorted({L for L, _ in profile})
    cache = {}

    def tag(text):
        return cache.setdefault(text, py_detect(text, profile, langs))

    rows = _rows(odd, "video_trending", ["snapshot_id", "video_id", "title", "description", "category_id", "trending_time"])
    for r in rows:
        r["title_lang"], r["desc_lang"] = tag(r["title"]), tag(r["description"])
    half = [r for r in rows if r["trending_time"].month >= 7 and r["description"] is not None]
    target = [r for r in half if "id" in (r["title_lang"], r["desc_lang"])]
    first = {}
    for r in sorted(target, key=lambda r: r["snapshot_id"]):
        first.setdefault(r["title"], r)
    dictionary = [(r["emoji"], r["name"]) for r in _rows(odd, "emoji_dictionary", ["emoji", "name"])]
    return {"all": rows, "half": half, "target": target, "first": list(first.values()), "emoji": dictionary}


def in_title(rows, dictionary):
    return sorted((r["snapshot_id"], e) for r in rows if r["title"] for e, _ in dictionary if e in r["title"])


def test_indonesian_rows_and_their_texts(spark, odd, plain):
    got = {r.snapshot_id: (r.title_lang, r.desc_lang, r.category_id) for r in tp.filter_language_job(spark, odd).collect()}
    assert got == {r["snapshot_id"]: (r["title_lang"], r["desc_lang"], r["category_id"]) for r in plain["target"]}
    texts = {}
    for r in plain["first"]:
        parts = [py_demojize(r[c], plain["emoji"]) for c in ("title", "description")]
        texts[r["snapshot_id"]] = (r["category_id"], None if None in parts else " ".join(parts))
    for job in (tp.concat_text_job, tp.indonesian_text_prep_job):
        assert {r.snapshot_id: (r.category_id, r.all_text) for r in job(spark, odd).collect()} == texts


def test_title_emoji_rows_and_counts(spark, odd, plain):
    hits = in_title(plain["first"], plain["emoji"])
    assert hits
    rows = tp.emoji_rows_job(spark, odd).collect()
    assert sorted((r.snapshot_id, r.emoji) for r in rows) == hits
    by_id = {r["snapshot_id"]: r for r in plain["first"]}
    assert all((r.title, r.description, r.category_id) == tuple(by_id[r.snapshot_id][c] for c in ("title", "description", "category_id"))
               for r in rows)
    assert tuple(tp.emoji_count_job(spark, odd).first()) == (len(hits), len({i for i, _ in hits}))


def test_languages_by_category_and_emoji(spark, odd, plain):
    snapshots, videos = Counter(), defaultdict(set)
    for r in plain["half"]:
        key = r["category_id"], r["title_lang"]
        snapshots[key] += 1
        videos[key].add(r["video_id"])
    got = {(r.category_id, r.title_lang): (r.snapshots, r.videos) for r in tp.language_by_category_job(spark, odd).collect()}
    assert got == {k: (n, len(videos[k])) for k, n in snapshots.items()}
    titles = {r["title"]: r["title_lang"] for r in plain["all"] if r["title"] is not None}
    usage = Counter((lang, e, name) for t, lang in titles.items() for e, name in plain["emoji"] if e in t)
    assert {(r.title_lang, r.emoji, r.name): r.titles for r in tp.emoji_usage_by_language_job(spark, odd).collect()} == usage


def test_language_sample_is_tagged_and_stable(spark, odd, plain):
    rows = tp.language_sample_job(spark, odd).collect()
    half = {r["snapshot_id"]: r for r in plain["half"]}
    assert len({r.snapshot_id for r in rows}) == 10
    for r in rows:
        want = half[r.snapshot_id]
        assert (r.title_lang, r.desc_lang) == (want["title_lang"], want["desc_lang"])
        assert r.description == want["description"].lower() and r.title == (want["title"] and want["title"].lower())
    assert sorted(map(str, tp.language_sample_job(spark, odd).collect())) == sorted(map(str, rows))


def test_detection_report_equals_profiles_learned_apart(spark, odd):
    texts = [r for r in _rows(odd, "language_texts", ["text_id", "text", "lang"]) if r["text"] is not None]
    pairs = []
    for fold in range(5):
        profile = py_profile([(r["text"], r["lang"]) for r in texts if r["text_id"] % 5 != fold])
        langs = sorted({L for L, _ in profile})
        pairs += [(r["lang"].strip().lower(), py_detect(r["text"], profile, langs)) for r in texts if r["text_id"] % 5 == fold]
    report = {r["class"]: r for r in tp.language_detection_report_job(spark, odd).collect()}
    classes = {c for pair in pairs for c in pair if c is not None}
    assert set(report) == classes | {"accuracy", "macro avg", "weighted avg"}
    for c in classes:
        hits, said, true = (sum(x) for x in zip(*[(y == p == c, p == c, y == c) for y, p in pairs]))
        assert report[c].support == true
        assert report[c].precision == pytest.approx(hits / said if said else 0)
        assert report[c].recall == pytest.approx(hits / true if true else 0)
    assert report["accuracy"].f1 == pytest.approx(sum(y == p for y, p in pairs) / len(pairs))
    assert report["accuracy"].support == report["macro avg"].support == len(pairs)


def test_languages_are_found_once_for_each_different_text(spark):
    """Made-up snapshots: two share their texts; a null id comes before all others."""
    rows = spark.createDataFrame(
        [(3, "a", "x", 1), (2, "a", "x", 1), (4, "a", "y", 1), (5, None, "y", 1), (None, None, "y", 1)],
        "snapshot_id long, title string, description string, category_id long",
    )
    found = tp.first_of_texts(rows).select("snapshot_id", "title", "description").collect()
    assert {tuple(r) for r in found} == {(2, "a", "x"), (4, "a", "y"), (None, None, "y")} and len(found) == 3


def test_each_different_word_is_cut_into_ngrams_once(spark):
    """Made-up texts in one language."""
    texts = spark.createDataFrame([("Ini itu ini", "ID"), ("ini!", "id "), ("12", "id"), (None, "id")], "text string, lang string")
    words = {r.word: r["count"] for r in lg.word_counts(texts, "text", "lang", F.lit(0)).collect()}
    assert words == {"ini": 3, "itu": 1, "": 3}
    grams = {r.ngram: r["count"] for r in lg.ngram_counts(texts, "text", "lang", F.lit(0)).collect()}
    assert grams == {"i": 7, "n": 3, "t": 1, "u": 1, "in": 3, "ni": 3, "it": 1, "tu": 1, "ini": 3, "itu": 1, "": 3}
