"""Inputs and stops that must not lose rows or end a job; all values are made up for the tests."""

import pandas as pd
from pyspark.sql import functions as F

from trendlens.functions.emoji import replace_with_names
from trendlens.ml.text_features import learn_vocabulary
from trendlens.operators.quality import repeated_rows
from trendlens.operators.ranking import largest_remainder_quotas
from trendlens.operators.upsert import LatestStateTable
from trendlens.session import path_exists
from trendlens.sources.csv_files import EXPORT_FIELDS, parse_exports, split_records


def test_rows_a_microsecond_apart_are_not_repeats(spark):
    rows = spark.sql("""select * from values (1, timestamp_ntz'2021-07-01 00:00:00.000001'),
        (2, timestamp_ntz'2021-07-01 00:00:00.000002'), (3, timestamp_ntz'2021-07-01 00:00:00.000002') t(snapshot_id, at)""")
    assert [r.snapshot_id for r in repeated_rows(rows).collect()] == [3]


def test_merge_goes_on_after_a_stop_before_its_commit(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0), ("b", 1, 3.0)], "id string, month long, x double")
    table = LatestStateTable(spark, str(tmp_path / "state"), "id", "month", rows.schema)
    with monkeypatch.context() as broken:
        broken.setattr(spark, "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        try:
            LatestStateTable.merge_all(table, rows, "month")
        except RuntimeError:
            pass
    assert sorted(map(tuple, table.merge_all(rows, "month").collect())) == [("a", 2, 2.0), ("b", 1, 3.0)]
    assert table.merged_batches() == {"1", "2"}
    assert not table.merge(rows, "2")


def test_long_mixed_width_text_gets_its_emoji_names(spark):
    text = "aé" * 100_000 + "\U0001F44D"
    row = spark.createDataFrame([(text, [("\U0001F44D", ":thumbs_up:")])], "t string, c array<struct<emoji:string,name:string>>")
    assert row.select(replace_with_names(F.col("t"), F.col("c")).alias("out")).first().out == "aé" * 100_000 + " :thumbs_up: "


def test_export_records_of_any_length_and_column_order():
    names = list(reversed(EXPORT_FIELDS))
    content = ",".join(names) + "\n" + ",".join(names) + "\n" + '"' + "x" * 200_000 + "\nnever closed"
    (out,) = split_records(iter([pd.DataFrame({"export_id": [1], "content": [content]})]))
    assert out["fields"][0] == list(EXPORT_FIELDS)
    assert out["n_fields"].tolist() == [len(EXPORT_FIELDS), 1]


def test_records_of_large_exports_leave_the_task_bit_by_bit(monkeypatch):
    monkeypatch.setattr("trendlens.sources.csv_files.RECORDS_AT_ONCE", 4)
    content = ",".join(EXPORT_FIELDS) + "\n" + "\n".join(",".join([str(i)] * len(EXPORT_FIELDS)) for i in range(5))
    parts = list(split_records(iter([pd.DataFrame({"export_id": [1, 2], "content": [content, content]})])))
    assert [len(p) for p in parts] == [4, 4, 2]
    assert [n for p in parts for n in p["record_no"]] == [1, 2, 3, 4, 5] * 2


def test_exports_without_records_are_read(spark, monkeypatch):
    header = ",".join(EXPORT_FIELDS)
    exports = spark.createDataFrame([(1, header), (2, None), (3, "")], "export_id long, content string")
    assert [df.count() for df in parse_exports(exports)] == [0, 0]
    monkeypatch.setattr("trendlens.sources.csv_files.RECORDS_AT_ONCE", 2)
    full = pd.DataFrame({"export_id": [1], "content": [header + "\n1\n2"]})
    assert [len(p) for p in split_records(iter([full]))] == [2]


def test_document_frequency_bounds_are_exact(spark):
    rows = spark.range(90).select(F.when(F.col("id") < 63, F.array(F.lit("often"), F.lit("all"))).otherwise(F.array(F.lit("all"))).alias("tokens"))
    vocabulary, n = learn_vocabulary(rows, 0.15, 0.7)
    assert n == 90 and [r.term for r in vocabulary.collect()] == ["often"]


def test_quotas_of_very_large_classes(spark):
    sizes = spark.createDataFrame([("a", 20_000_000_000), ("b", 10_000_000_000)], "c string, n long")
    quotas = {r.c: r.quota for r in largest_remainder_quotas(sizes, "c", "n", 0.8).collect()}
    assert quotas == {"a": 16_000_000_000, "b": 8_000_000_000}


def test_path_exists_asks_the_file_system_spark_uses(spark, tmp_path):
    assert path_exists(spark, str(tmp_path)) and not path_exists(spark, f"file://{tmp_path}/none")


def test_vocabulary_reads_the_texts_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def tokens(i):
        read.add(1)
        return ["all", f"t{i % 2}"]

    rows = spark.range(20).select(tokens.asNondeterministic()("id").alias("tokens"))
    counted = rows.count() and read.value
    vocabulary, _ = learn_vocabulary(rows, 0.15, 0.7)
    assert [r.term for r in vocabulary.orderBy("term_index").collect()] == ["t0", "t1"]
    assert read.value == 20 + 2 * counted
