"""Stream jobs on small arrivals built here, checked against plain Python.

The snapshot rows below are made up for the tests.
"""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from trendlens.session import new_folder
from trendlens.sources.tables import VIDEO_TRENDING_SCHEMA
from trendlens.streaming import jobs
from trendlens.streaming.tables import BatchAppendTable, KeyedStateTable

T0 = dt.datetime(2021, 7, 1, 4, 0, 0)


def snap(i, video, title, hours, views, lag_days=0.5, desc="d"):
    t = T0 + dt.timedelta(hours=hours)
    return (i, video, t, title, "ch", t - dt.timedelta(days=1), None, 10, views, None, None, None, desc,
            t + dt.timedelta(days=lag_days))


# Three arrival files; repeats (equal apart from snapshot_id) across and within files,
# a null title, a restated snapshot, a row ingested too late, a late-arriving old row.
FILES = [
    [snap(1, "a", "A", 0, 100), snap(2, "b", None, 1, 5), snap(3, "a", "A", 0, 100),
     snap(4, "c", "C", 30, 7, lag_days=20)],
    [snap(5, "a", "A", 24, 150), snap(6, "a", "A", 24, 151), snap(7, "b", None, 1, 5),
     snap(8, "d", "D", 48, 9, desc=None)],
    [snap(9, "a", "A", 0, 100), snap(10, "e", "A", 2, 1), snap(11, "d", "D", 48, 9, desc=None)],
]


def content(r):
    return r[1:]


@pytest.fixture()
def landing(spark):
    folder = new_folder(spark, "t-landing")

    def land(k):
        spark.createDataFrame(FILES[k], VIDEO_TRENDING_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{k}")

    return folder, land


def folders(spark, name):
    return jobs.StreamFolders(new_folder(spark, f"t-{name}-ckpt"), new_folder(spark, f"t-{name}-table"))


def run_with_restart(spark, landing, run, name):
    folder, land = landing
    f = folders(spark, name)
    land(0)
    run(f"{folder}/*", f)
    land(1)
    land(2)
    run(f"{folder}/*", f)
    return run(f"{folder}/*", f)  # a third start with nothing new changes nothing


def all_rows():
    return [r for f in FILES for r in f]


def test_ingest_drops_repeats_and_survives_restart(spark, landing):
    out = run_with_restart(spark, landing, lambda p, f: jobs.run_snapshot_ingest(spark, p, f), "ingest")
    firsts = {}
    for r in sorted(all_rows()):
        firsts.setdefault(content(r), r[0])
    assert sorted(r.snapshot_id for r in out.collect()) == sorted(firsts.values())
    assert out.columns == VIDEO_TRENDING_SCHEMA.fieldNames()


def test_ingest_compares_a_batch_only_with_rows_of_its_time(spark):
    """Otherwise each batch would read the keys of the whole table."""
    folder, f = new_folder(spark, "t-span-landing"), folders(spark, "span")
    days = [[snap(1, "a", "A", 0, 1), snap(2, "b", "B", 1, 1)], [snap(3, "a", "A", 48, 1)], [snap(4, "a", "A", 96, 1), snap(5, "b", "B", 97, 1)]]
    for k, rows in enumerate(days):
        spark.createDataFrame(rows, VIDEO_TRENDING_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{k}")
    jobs.run_snapshot_ingest(spark, f"{folder}/*", f)
    table = BatchAppendTable(spark, f.table, jobs.INGEST_SCHEMA).read()
    found = jobs.possible_originals(table, spark.createDataFrame([snap(6, "a", "A", 48, 1), snap(7, "c", "C", 60, 1)], VIDEO_TRENDING_SCHEMA))
    assert [r.snapshot_id for r in found.collect()] == [3]
    assert "PushedFilters: [Or(IsNull(ingested_second)" in found._jdf.queryExecution().toString()


def test_ingest_drops_repeats_without_a_time_and_of_older_tables(spark):
    folder, f = new_folder(spark, "t-older-landing"), folders(spark, "older")
    timeless = (*snap(2, "b", "B", 0, 1)[:-1], None)
    first, later = [snap(1, "a", "A", 0, 1), timeless], [(3, *content(timeless)), snap(4, "a", "A", 0, 1), snap(5, "c", "C", 90, 1), (6, *content(timeless))]
    # A table whose first batch was stored before it had the column ingested_second.
    stored = jobs.first_of_repeats(spark.createDataFrame(first, VIDEO_TRENDING_SCHEMA)).drop("ingested_second")
    BatchAppendTable(spark, f.table, stored.schema).append(stored, -1)
    for k, rows in enumerate([later, [], [(7, *content(timeless)), snap(8, "c", "C", 90, 1)]]):
        spark.createDataFrame(rows, VIDEO_TRENDING_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{k}")
    assert sorted(r.snapshot_id for r in jobs.run_snapshot_ingest(spark, f"{folder}/*", f).collect()) == [1, 2, 5]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_quality_counts_equal_the_report_in_any_order(spark, order):
    from trendlens.operators.quality import check_counts
    from trendlens.streaming.quality import run_quality_counts

    known = spark.createDataFrame([("10",), ("11",)], "id string")
    late = (12, "c", T0, "C", "ch", T0 + dt.timedelta(hours=1), None, 99, 1, None, 3, 4, " \t\n", T0 + dt.timedelta(hours=24))
    files = [[*FILES[0], late], FILES[1], FILES[2]]
    folder, f = new_folder(spark, "t-quality-landing"), folders(spark, "quality")
    for number, k in enumerate(order):
        spark.createDataFrame(files[k], VIDEO_TRENDING_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{number}")
        if number != 1:
            run_quality_counts(spark, f"{folder}/*", f, known)
    counts = {r.check: r["rows"] for r in run_quality_counts(spark, f"{folder}/*", f, known).collect()}
    everything = spark.createDataFrame([r for part in files for r in part], VIDEO_TRENDING_SCHEMA)
    assert counts == {r.check: r["rows"] for r in check_counts(everything, known).collect()}
    assert counts == {"rows": 12, "null_title": 2, "null_description": 2, "blank_description": 1, "null_like": 12, "null_dislike": 11,
                      "repeat": 4, "restated": 1, "late": 1, "publish_after_trending": 1, "unknown_category": 1}


def test_quality_counts_keep_no_state_per_snapshot(spark, tmp_path):
    """A Python call and a state for every snapshot would take hours on large tables."""
    from trendlens.streaming.quality import run_quality_counts

    f = jobs.StreamFolders(str(tmp_path / "checkpoint"), str(tmp_path / "table"))
    folder = new_folder(spark, "t-stateless-landing")
    spark.createDataFrame(FILES[0], VIDEO_TRENDING_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-0")
    run_quality_counts(spark, f"{folder}/*", f, spark.createDataFrame([("10",)], "id string"))
    assert (tmp_path / "checkpoint" / "offsets").exists() and not (tmp_path / "checkpoint" / "state").exists()


def test_daily_counts_allowance_and_restart(spark, landing):
    out = run_with_restart(spark, landing, lambda p, f: jobs.run_daily_counts(spark, p, f), "daily")
    rows, videos = defaultdict(int), defaultdict(set)
    for r in all_rows():
        if r[13] <= r[2] + dt.timedelta(days=15):
            rows[r[2].date()] += 1
            videos[r[2].date()].add(r[1])
    expected = sorted((d, rows[d], len(videos[d])) for d in rows)
    assert sorted((r.day, r.snapshots, r.videos) for r in out.collect()) == expected


def test_title_duration_upsert_and_restart(spark, landing):
    out = run_with_restart(spark, landing, lambda p, f: jobs.run_title_duration(spark, p, f), "duration")
    agg = {}
    for r in all_rows():
        if r[3] is None:
            continue
        n, lo, hi = agg.get(r[3], (0, r[2], r[2]))
        agg[r[3]] = (n + 1, min(lo, r[2]), max(hi, r[2]))
    got = {r.title: (r.trending_duration, r.trending_start_date, r.trending_last_date) for r in out.collect()}
    assert got == agg


def test_repeated_texts_are_tagged_and_scored_once_a_batch(spark, landing, monkeypatch):
    """A video trends for days with the same texts; every snapshot still gets its category."""
    sizes = []

    class Lengths:
        """Stands in for a saved model: the category is the length of the joined text."""

        @staticmethod
        def load(folder):
            return Lengths()

        def transform(self, texts):
            sizes.append(("scored", texts.count()))
            return texts.withColumn("predicted_category_id", F.length("all_text").cast("bigint"))

    def tagged(texts, profile):
        sizes.append(("tagged", texts.count()))
        return texts.withColumn("title_lang", F.when(F.col("title") != "C", "id")).withColumn("desc_lang", F.lit("en"))

    monkeypatch.setattr(jobs, "PipelineModel", Lengths)
    monkeypatch.setattr(jobs, "tag_title_and_description", tagged)
    folder, _ = landing
    rows = [snap(1, "a", "A", 0, 1), snap(2, "a", "A", 24, 2), snap(3, "a", "A", 48, 3), snap(4, "b", "A", 0, 1, desc="d \u2764"),
            snap(5, "c", "C", 0, 1), snap(6, "d", None, 0, 1), snap(7, "e", "A", 0, 1, desc=None), snap(8, "f", "Ad", 0, 1, desc="")]
    spark.createDataFrame(rows, VIDEO_TRENDING_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-0")
    hearts = spark.createDataFrame([("\u2764", ":red_heart:")], "emoji string, name string")
    f = folders(spark, "scores")
    scores = jobs.run_category_scoring(spark, f"{folder}/*", f, spark.createDataFrame([], "lang string"), hearts, "model")
    assert sorted(map(tuple, scores.collect())) == [(1, 3), (2, 3), (3, 3), (4, 17), (8, 3)]
    assert sizes == [("tagged", 4), ("scored", 3)]


def test_batch_table_ignores_replayed_batch(spark):
    table = BatchAppendTable(spark, new_folder(spark, "t-append"), VIDEO_TRENDING_SCHEMA)
    df = spark.createDataFrame(FILES[0], VIDEO_TRENDING_SCHEMA)
    assert table.append(df, 0) is True
    assert table.append(df, 0) is False
    assert table.read().count() == len(FILES[0])


def test_keyed_table_replaces_changed_keys_once(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = KeyedStateTable(spark, new_folder(spark, "t-keyed"), ["k"], schema)
    table.merge(spark.createDataFrame([("x", 1), ("y", 2)], schema), 0)
    table.merge(spark.createDataFrame([("y", 3), ("z", 4)], schema), 1)
    assert table.merge(spark.createDataFrame([("x", 99)], schema), 1) is False
    assert sorted(tuple(r) for r in table.read().collect()) == [("x", 1), ("y", 3), ("z", 4)]
