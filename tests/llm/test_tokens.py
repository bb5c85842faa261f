import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendlens.llm import packing, token_files
from trendlens.llm.tokens import END_ID, WordEncoder, vocabulary_path


def plain_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path())


def test_word_encoder_equals_whole_text_encoding(tokenizer):
    rng = random.Random(1)
    letters = "aéÉ'’.,<|>1 2\n\t́zSst-_²\x00\x85ßİΣ"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(800)]
    texts += ["", "<|endoftext|> <|ENDOFTEXT|>", "it's we'LL l'été x..!!", "a b c"]
    ids, offsets = WordEncoder(vocabulary_path()).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[offsets[i]:offsets[i + 1]].tolist() == plain_ids(tokenizer, text), repr(text)


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_round_trip(spark, odd_docs, tokenizer, tmp_path, encoding):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(odd_docs, path, vocabulary_path(), encoding)
    back = token_files.read_token_files(spark, path).orderBy("start").collect()
    texts = sorted(((r.doc_id, r.text) for r in odd_docs.collect()), key=lambda r: r[0])
    assert [r.doc_id for r in back] == [i for i, _ in texts]
    at = 0
    for row, (_, text) in zip(back, texts):
        assert row.ids == plain_ids(tokenizer, text)
        assert (row.start, row.n_tokens) == (at, len(row.ids))
        at += len(row.ids)
    few = token_files.read_token_files(spark, path).where("doc_id = 5").select("doc_id", "ids")
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,5)" in few._jdf.queryExecution().toString()


def test_token_files_of_an_empty_table(spark, odd_docs, tmp_path):
    path = str(tmp_path / "none")
    token_files.write_token_files(odd_docs.limit(0), path, vocabulary_path())
    assert token_files.with_checksum(token_files.read_token_files(spark, path)).count() == 0


def check_places(rows, max_tokens):
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for found in places.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= max_tokens
    return places


def test_packed_pieces_hold_every_token_without_gaps(spark, odd_docs, tokenizer):
    packed = packing.pack_documents(odd_docs, vocabulary_path(), 64).collect()
    check_places(packed, 64)
    for doc in odd_docs.where("doc_id <> 3").collect():
        ids = np.array(plain_ids(tokenizer, doc.text), "<u4")
        own = sorted((r for r in packed if r.doc_id == doc.doc_id), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert all(r.length == 64 for r in own[:-1]) and sum(r.length for r in own) == len(ids)
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own]
    assert packing.pack_documents(odd_docs.limit(0), vocabulary_path()).count() == 0


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_best_fit_keeps_every_limit_and_wastes_little(score):
    lengths = np.random.default_rng(3).integers(1, 77, 3000)
    limits = (100, 4, 6000)
    sequence, offset = packing.best_fit(lengths, limits, (1.0, 0.2, 0.2), score)
    count = np.bincount(sequence)
    assert count.max() <= limits[1]
    assert np.bincount(sequence, lengths).max() <= limits[0]
    assert np.bincount(sequence, lengths**2).max() <= limits[2]
    with pytest.raises(ValueError):
        packing.best_fit(np.array([90]), limits, (1.0, 0.2, 0.2), score)
    free, _ = packing.best_fit(lengths, (100, 100, 10_000), (1.0, 0.0, 0.0), "norm")
    assert free.max() + 1 <= 1.01 * np.ceil(lengths.sum() / 100)


def test_default_packing_weighs_all_three_rooms(spark):
    lengths = np.random.default_rng(5).integers(1, 60, 1500)
    rows = [(i, 0, 0, int(n), 0) for i, n in enumerate(lengths)]
    packed = packing.pack(spark.createDataFrame(rows, packing.PIECE_SCHEMA), 64).collect()
    found = [r.sequence_id for r in sorted(packed, key=lambda r: r.doc_id)]
    limits = (64, 64, 64 * 64)
    tokens_alone, _ = packing.best_fit(lengths, limits, (1.0, 0.0, 0.0), "norm")
    assert found == packing.best_fit(lengths, limits, (1.0, 1.0, 1.0), "norm")[0].tolist()
    assert found != tokens_alone.tolist()
    assert max(found) <= tokens_alone.max()


def test_groups_pack_apart_with_their_own_sequence_numbers(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 50)
    rows = spark.range(400).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"),
                                   (F.col("id") % 60 + 1).alias("length"), F.lit(0).cast("long").alias("ids_crc32"))
    packed = packing.pack(rows, 64).collect()
    assert len(packed) == 400 and len({r.sequence_id >> 32 for r in packed}) > 1
    check_places(packed, 64)


def test_large_ids_stay_exact_beside_missing_ones(spark, tokenizer):
    ids = [2**60 + 1, 2**60 + 3, None, -(2**62) - 1, None]
    docs = spark.createDataFrame([(i, f"text {n}") for n, i in enumerate(ids)], "doc_id long, text string").coalesce(1)
    for pack in (packing.pack_documents, packing.pack_documents_in_order):
        packed = pack(docs, vocabulary_path(), 64).collect()
        assert sorted(map(str, (r.doc_id for r in packed))) == sorted(map(str, ids))
        check_places(packed, 64)


def test_ordered_ranges_pack_in_separate_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 60)
    monkeypatch.setattr(packing, "PIECES_PER_RANGE", 10)
    rows = spark.range(600).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"),
                                   (F.col("id") % 60 + 1).alias("length"), F.lit(0).cast("long").alias("ids_crc32"),
                                   (F.col("id") * 7).alias("place"))
    packed = packing.pack_in_order(rows, 64).withColumn("task", F.spark_partition_id()).collect()
    check_places(packed, 64)
    assert len({r.task for r in packed}) > 5
    assert all(r.sequence_id >> 32 == r.doc_id // 10 for r in packed)
