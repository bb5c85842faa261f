import corpus_pipeline
from trendlens.llm import packing


def test_stages_keep_columns_and_drop_what_they_should(spark, odd_docs, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = spark.createDataFrame(stage(spark, docs, sf001).toPandas(), docs.schema)
        assert out.columns == docs.columns, name
        assert 0 < out.count() <= 2 * before
        docs = out
    packed = corpus_pipeline.pack_sequences(spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_odd_and_empty_rows_pass_every_stage(spark, odd_docs, sf001):
    for rows in (odd_docs, odd_docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, rows, sf001).collect()


def test_near_duplicates_leave_one_of_each(spark, odd_docs, sf001):
    kept = [r.text for r in corpus_pipeline.drop_near_duplicates(spark, odd_docs, sf001).collect()]
    assert kept.count("one") == 1
    assert sum(not (t or "").strip() for t in kept) == 1


def test_run_reads_and_writes_whole_tables(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001).collect()
    assert packed and max(r.offset + r.length for r in packed) <= 4096


def test_sequences_follow_the_written_order(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_RANGE", 50)
    path = str(tmp_path / "ordered")
    docs = spark.range(400).selectExpr("399 - id as doc_id", "repeat('word ', int(id % 7) * 100) as text", "id as turn")
    docs.orderBy("turn").write.parquet(path)
    packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(path), sf001).collect()
    assert len(packed) == 400
    assert all(r.sequence_id >> 32 == (399 - r.doc_id) // 50 for r in packed)


def test_language_stage_keeps_mixed_texts_and_unlabelled_corpora(spark, sf001):
    # Made-up texts in three made-up languages, and one text that holds all three.
    words = {"aa": "bada gada daba ", "bb": "lomi nilo molo ", "cc": "kesu tuke sute "}
    rows = [(i, text * 60, lang) for i, (lang, text) in enumerate(words.items())]
    rows += [(3, "".join(text * 60 for text in words.values()), None), (4, "123", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, sf001).collect()} == {0, 1, 2, 3}
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert corpus_pipeline.identify_language(spark, unlabelled, sf001).count() == 5


def test_rows_without_an_id_or_with_a_shared_one_stay(spark, sf001):
    texts = [" ".join(f"{name}{i}" for i in range(80)) for name in ("ant", "bee", "cow", "dog")]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in zip([None, None, 7, 7], texts)],
                                 "doc_id long, text string, lang string, source string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert {(r.doc_id, r.text) for r in kept.collect()} == {(r.doc_id, r.text) for r in docs.collect()}
