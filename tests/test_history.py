import datetime as dt

from trendlens.plans import history as h
from trendlens.plans.ingest import trending_csv_ingest_job

DAY = dt.datetime(2021, 7, 1)
VERSION = ("video_id string, trending_time timestamp_ntz, title string, channel_name string, publish_time timestamp_ntz, tags string, "
           "category_id long, view long, like long, dislike long, comment_count long, description string, source string, "
           "arrived_at timestamp_ntz, row_id long, record_no long")


def version(video, title, arrived, source, row_id, record_no=0, day=0):
    return (video, DAY + dt.timedelta(days=day), title, None, None, None, 1, row_id, None, None, None, None, source,
            DAY + dt.timedelta(hours=arrived), row_id, record_no)


# Made-up versions: later arrivals, ties between and within sources, a later version with nulls, repeats.
FIRST = [version("a", "old", 1, "store", 1), version("a", "new", 2, "export", 1, 1), version("a", "tie", 2, "store", 2),
         version("b", "x", 1, "export", 1, 2), version("b", "y", 1, "export", 1, 3), version("c", "x", 1, "store", 3),
         version("c", "x", 1, "store", 4), version("c", "z", 1, "store", 5, day=1)]
LATER = [version("b", None, 9, "export", 2, 1), version("d", "d", 1, "store", 6)]


def brute(rows):
    out = {}
    for r in rows:
        out.setdefault(r[:2], []).append(r)
    return {k: (max(v, key=lambda r: (r[13], r[12] == "store", r[14], r[15])), len(v)) for k, v in out.items()}


def listed(history):
    return {(r.video_id, r.trending_time): (r.title, r.view, r.source, r.arrived_at, r.versions) for r in history.read().collect()}


def expected(rows):
    return {k: (r[2], r[7], r[12], r[13], n) for k, (r, n) in brute(rows).items()}


def test_merging_keeps_whole_latest_versions(spark, tmp_path):
    history = h.SnapshotHistory(spark, str(tmp_path / "history"), parts=7)
    first, later = (spark.createDataFrame(rows, VERSION) for rows in (FIRST, LATER))
    assert history.merge(first) > 0
    assert listed(history) == expected(FIRST)
    assert history.merge(first) == 0
    assert 0 < history.merge(first.unionByName(later)) <= 2
    assert listed(history) == expected(FIRST + LATER)
    assert history.merge(later) == 0 and history.read().count() == 5


def test_reading_leaves_out_parts_that_were_made_again(spark, tmp_path):
    history = h.SnapshotHistory(spark, str(tmp_path / "history"), parts=2)
    history.merge(spark.createDataFrame(FIRST, VERSION))
    history.merge(spark.createDataFrame(LATER, VERSION))
    made = {(p.parent.parent.name, p.parent.name) for p in (tmp_path / "history" / "latest").rglob("*.parquet")}
    newest = {part: max(m for p, m in made if p == part) for part, _ in made}
    assert len(made) > len(newest)
    rows = history.read()
    assert {tuple(f.split("/")[-3:-1]) for f in rows.inputFiles()} == set(newest.items())
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_a_run_that_stopped_halfway_is_made_good(spark, tmp_path, monkeypatch):
    history = h.SnapshotHistory(spark, str(tmp_path / "history"), parts=3)
    history.merge(spark.createDataFrame(FIRST, VERSION))

    def stop(versions):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(h, "latest_versions", stop)
        try:
            history.merge(spark.createDataFrame(LATER, VERSION))
        except RuntimeError:
            pass
    assert listed(history) == expected(FIRST)
    history.merge(spark.createDataFrame(LATER, VERSION))
    assert listed(history) == expected(FIRST + LATER)


def test_no_versions_give_an_empty_history(spark, tmp_path):
    history = h.SnapshotHistory(spark, str(tmp_path / "history"))
    assert history.merge(spark.createDataFrame([], VERSION)) == 0
    assert history.read().count() == 0
    assert history.merge(spark.createDataFrame(FIRST, VERSION)) > 0
    assert listed(history) == expected(FIRST)


def test_history_of_store_and_exports(spark, sf001):
    found = h.trending_history_build_job(spark, sf001).collect()
    rows = [tuple(r) for r in h.stored_versions(spark.read.parquet(f"{sf001}/video_trending.parquet")).collect()]
    arrived = {r.export_id: r.exported_at for r in spark.read.parquet(f"{sf001}/trending_exports.parquet").collect()}
    for r in trending_csv_ingest_job(spark, sf001).collect():
        if r.video_id is not None and r.trending_time is not None:
            rows.append((r.video_id, r.trending_time, *[r[c] for c in h.CONTENT], "export", arrived[r.export_id], r.export_id, r.record_no))
    want = brute(rows)
    assert sum(r.versions for r in found) == len(rows)
    assert {tuple(r)[:2]: tuple(r) for r in found} == {k: (*r[:14], n) for k, (r, n) in want.items()}
