import csv
import datetime as dt
import io

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from trendlens.operators import quality
from trendlens.plans import ingest
from trendlens.plans import reports as rp
from trendlens.plans.reference_sql import reference_sql
from trendlens.session import new_folder
from trendlens.sources import csv_files
from trendlens.sources.tables import VIDEO_TRENDING_SCHEMA

JOBS = {
    "duplicate_snapshots": rp.duplicate_snapshots_job,
    "trending_quality_report": rp.trending_quality_report_job,
    "trending_statistics_report": rp.trending_statistics_report_job,
}


def made_up_snapshot(number, video, hours, description="d", likes=1):
    seen = dt.datetime(2021, 7, 1)
    arrived = None if hours is None else seen + dt.timedelta(hours=hours)
    return (number, video, seen, "t", "c", seen, None, 10, 5, likes, None, None, description, arrived)


def test_flagged_rows_come_once_for_each_check(spark):
    # "a" is late and repeated, "b" on time and repeated, "c" has no arrival time, "d" has no id, "e" is restated.
    rows = [made_up_snapshot(*r) for r in [(1, "a", 30), (2, "a", 30), (3, "b", 1, None), (4, "b", 1, None), (5, "b", 1, None), (6, "c", None),
                                           (7, "c", None), (None, "d", 25), (8, "e", 24), (9, "e", 24, "d", None)]]
    snaps = spark.createDataFrame(rows, VIDEO_TRENDING_SCHEMA)
    flagged = quality.late_and_repeat_rows(snaps)
    assert flagged.columns == [*snaps.columns, "check"]
    found = [(r.video_id, r.snapshot_id, r.check) for r in flagged.collect()]
    assert sorted(found, key=str) == sorted([("a", 1, "late"), ("a", 2, "late"), ("a", 2, "repeat"), ("b", 4, "repeat"), ("b", 5, "repeat"),
                                             ("c", 7, "repeat"), ("d", None, "late")], key=str)
    counts = {r.check: r["rows"] for r in quality.check_counts(snaps, spark.createDataFrame([("11",)], "id string")).collect()}
    assert counts == {"rows": 10, "null_title": 0, "null_description": 3, "blank_description": 0, "null_like": 1, "null_dislike": 10,
                      "late": 3, "publish_after_trending": 0, "unknown_category": 10, "repeat": 4, "restated": 1}
    # The same number in another column is another version.
    moved = spark.createDataFrame([(*made_up_snapshot(n, "f", 1)[:9], *likes, None, "d", None) for n, likes in ((1, (7, None)), (2, (None, 7)))], VIDEO_TRENDING_SCHEMA)
    counts = {r.check: r["rows"] for r in quality.check_counts(moved, spark.createDataFrame([("10",)], "id string")).collect()}
    assert (counts["repeat"], counts["restated"], counts["unknown_category"]) == (0, 1, 0)
    assert {r["rows"] for r in quality.check_counts(snaps.limit(0), spark.createDataFrame([], "id string")).collect()} == {0}


def test_quality_checks_share_their_scans(spark, sf001):
    snaps = spark.read.schema(VIDEO_TRENDING_SCHEMA).parquet(f"{sf001}/video_trending.parquet")
    known = spark.createDataFrame([("10",)], "id string")
    for df, scans in ((quality.late_and_repeat_rows(snaps), 2), (quality.check_counts(snaps, known), 1)):
        assert df._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == scans


def test_churn_profile_report_sections(spark, data_root):
    base = str(data_root / "odd")
    rows = rp.churn_profile_report_job(spark, base).collect()
    sections = {r.section for r in rows}
    assert sections == {"rows", "customers", "class_share", "histogram", "category_count"}
    n = pq.ParquetFile(f"{base}/churn_customers.parquet").metadata.num_rows
    assert [r.rows for r in rows if r.section == "rows"] == [n]
    hist = [r for r in rows if r.section == "histogram"]
    assert len(hist) == 3 * 2 * 20


def py_parse_export(content):
    """Brute-force record split and typing of one export file."""
    nulls = {"", "NA", "null", "N/A", "NaN", "n/a"}
    reader = csv.reader(io.StringIO(content, newline=""))
    next(reader)
    good, bad = [], []
    for no, fields in enumerate((f for f in reader if f), start=1):
        if len(fields) != 12:
            bad.append(no)
            continue
        vals = [None if f in nulls else f for f in fields]
        ok = all(v is None or (v.lstrip("+-").isdigit() and v.strip() == v) for v in (vals[i] for i in (6, 7, 8, 9, 10)))
        (good if ok else bad).append(no)
    return good, bad


def test_export_ingest_matches_brute_force_and_is_idempotent(spark, data_root):
    base = str(data_root / "odd")
    exports = spark.read.parquet(f"{base}/trending_exports.parquet")
    tables = ingest.IngestTables(new_folder(spark, "t-snap"), new_folder(spark, "t-quar"))
    first = ingest.ingest_exports(spark, exports, tables)
    n_first = first.count()
    again = ingest.ingest_exports(spark, exports, tables)
    assert again.count() == n_first
    assert again.select("export_id", "record_no").distinct().count() == n_first
    quarantine = spark.read.parquet(tables.quarantine).count()
    expected_good = expected_bad = 0
    for row in exports.select("content").collect():
        g, b = py_parse_export(row.content)
        expected_good += len(g)
        expected_bad += len(b)
    # the brute force checks field counts and integers; timestamps may quarantine a few more
    assert n_first + quarantine == expected_good + expected_bad
    assert quarantine >= expected_bad


def test_timestamp_offsets_become_utc(spark):
    df = spark.createDataFrame(
        [("2021-07-03T05:12:07.000Z",), ("2021-07-03 12:12:07+07:00",), ("2021-07-03 05:12:07",),
         ("2021-02-30 01:00:00",), ("not a time",), (None,)], "t string")
    got = [r.u for r in df.select(csv_files.parse_timestamp_utc(F.col("t")).alias("u")).collect()]
    assert [str(v) if v else None for v in got] == [
        "2021-07-03 05:12:07", "2021-07-03 05:12:07", "2021-07-03 05:12:07", None, None, None]


def test_csv_round_trip_infers_types(spark, data_root):
    base = str(data_root / "odd")
    churn = spark.read.parquet(f"{base}/churn_customers.parquet")
    path = new_folder(spark, "t-churn-csv")
    csv_files.write_csv(churn, path)
    back = csv_files.read_csv_inferred(spark, path)
    assert dict(back.dtypes)["customerID"] == "bigint"
    assert dict(back.dtypes)["MonthlyCharges"] == "double"
    assert back.count() == churn.count()
    cols = [c for c in churn.columns]
    assert back.select(cols).exceptAll(churn.select([F.col(c).cast(t) for c, t in back.dtypes])).count() == 0
