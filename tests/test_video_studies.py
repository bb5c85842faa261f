import datetime as dt
import itertools
from collections import defaultdict

import numpy as np
import pytest

from compare import assert_same_rows
from trendlens.operators.associations import tag_associations
from trendlens.operators.growth import hours_to_trend, video_growth
from trendlens.operators.quantiles import exact_quantiles
from trendlens.plans import trending_stats as ts
from trendlens.plans.reference_sql import reference_sql

JOBS = {
    "tag_associations": ts.tag_associations_job,
    "video_growth": ts.video_growth_job,
    "time_to_trend": ts.time_to_trend_job,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, folder, name):
    base = str(data_root / folder)
    assert_same_rows(JOBS[name](spark, base), base, reference_sql(name))


def test_tag_pairs_match_a_plain_count(spark):
    # Made-up tags: quotes, empty parts, repeated rows, one tag on most videos.
    rng = np.random.default_rng(1)
    pool = ['"a b"', "a b", "", '""', '"', "é", "Z", "common", '"common"']
    rows = [(f"v{i % 70}", "|".join(rng.choice(pool, rng.integers(1, 6)))) for i in range(200)]
    rows += [("v1", "[none]"), ("w", "[none]"), ("x", None), ("y", "[none]|common|é"), ("y", "é")]
    tags = defaultdict(set)
    for video, text in rows:
        for part in [] if text in (None, "[none]") else text.split("|"):
            bare = part[1:-1] if len(part) >= 2 and part[0] == part[-1] == '"' else part
            tags[video] |= {bare} - {""}
    n, single, both = len({v for v, _ in rows}), defaultdict(int), defaultdict(int)
    for own in tags.values():
        for tag in own:
            single[tag] += 1
        for pair in itertools.combinations(sorted(own), 2):
            both[pair] += 1
    found = tag_associations(spark.createDataFrame(rows, "video_id string, tags string")).collect()
    assert {(r.tag_a, r.tag_b): (r.videos, r.videos_a, r.videos_b) for r in found} == {
        (a, b): (c, single[a], single[b]) for (a, b), c in both.items()}
    for r in found:
        assert r.lift == pytest.approx(r.videos * n / (r.videos_a * r.videos_b))


SNAPSHOT = ("snapshot_id long, video_id string, trending_time timestamp_ntz, ingested_at timestamp_ntz, "
            "publish_time timestamp_ntz, category_id long, view long, like long")


def snapshot(number, video, day, view, like=1, late=0, category=1, hour=0):
    time = dt.datetime(2021, 7, 1) + dt.timedelta(days=day, hours=hour)
    return number, video, time, time + dt.timedelta(hours=late), dt.datetime(2021, 7, 1, 12), category, view, like


def test_growth_small_cases(spark):
    rows = [
        snapshot(1, "up", 0, 10), snapshot(2, "up", 1, 30, None), snapshot(3, "up", 40, 50, 7), snapshot(4, "up", 41, 51),
        snapshot(5, "restated", 0, 5), snapshot(6, "restated", 0, 8, late=2), snapshot(7, "restated", 0, 6, late=1),
        snapshot(8, "restated", 1, 9), snapshot(9, "restated", 1, 4),
        snapshot(10, "once", 3, 1), snapshot(10, "once", 3, 1),
        snapshot(11, "down", 0, 9), snapshot(12, "down", 1, 4), snapshot(13, "down", 2, 2),
        snapshot(14, "gap", 0, 5), snapshot(15, "gap", 1, None), snapshot(16, "gap", 2, 9),
    ]
    found = {r.video_id: r for r in video_growth(spark.createDataFrame(rows, SNAPSHOT)).collect()}
    start = dt.datetime(2021, 7, 1)
    assert {k: (r.snapshots, r.view_first, r.view_last, r.like_first, r.like_last, r.jump) for k, r in found.items()} == {
        "up": (4, 10, 51, 1, 1, 20), "restated": (2, 8, 4, 1, 1, -4), "once": (1, 1, 1, 1, 1, None),
        "down": (3, 9, 2, 1, 1, -2), "gap": (3, 5, 9, 1, 1, None)}
    # Two equal jumps, the second across months: the earlier one counts.
    assert found["up"].jump_time == start + dt.timedelta(days=1)
    assert found["once"].jump_time is None and found["down"].jump_time == start + dt.timedelta(days=2)


def test_hours_to_trend_ignore_the_session_clock(spark):
    rows = [(1, "a", dt.datetime(2021, 3, 29), None, dt.datetime(2021, 3, 27), 5, 1, 1),
            (2, "a", dt.datetime(2021, 3, 29), None, dt.datetime(2021, 3, 1), 6, 1, 1),
            (3, "b", dt.datetime(2021, 3, 1), None, dt.datetime(2021, 3, 1, 0, 30), 5, 1, 1)]
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        found = hours_to_trend(spark.createDataFrame(rows, SNAPSHOT)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {r.video_id: (r.category_id, r.hours) for r in found} == {"a": (5, 48.0), "b": (5, -0.5)}


@pytest.mark.parametrize("bucket", [2_000_000, 50])
def test_quantiles_match_sorted_lists(spark, bucket):
    rng = np.random.default_rng(2)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 6, 900) ** 2, rng.normal(size=900).round(1))]
    rows += [(99, 7.0), (98, None), (None, 1.0)]
    found = exact_quantiles(spark.createDataFrame(rows, "g long, v double"), "g", "v", (0.0, 0.3, 0.5, 1.0), "abcd",
                            rows_per_bucket=bucket).collect()
    lists = defaultdict(list)
    for g, v in rows:
        if g is not None and v is not None:
            lists[g].append(v)
    assert {r.g: r["values"] for r in found} == {g: len(v) for g, v in lists.items()}
    for r in found:
        assert list(r)[2:] == pytest.approx(np.quantile(lists[r.g], [0.0, 0.3, 0.5, 1.0]).tolist())
