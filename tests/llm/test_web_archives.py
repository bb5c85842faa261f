import base64
import gzip
import hashlib

import pytest

from trendlens.llm import web_archives as wa

LONG = "<p>same text</p>" * 90
# Made-up pages: repeats, records inside a payload, odd addresses, missing values.
PAGES = [
    (1, "http://a.example/1", LONG), (7, "http://a.example/7", LONG), (4, "http://a.example/4", LONG),
    (9, "http://a.example/9", "short"), (10, "http://a.example/10", "short"), (11, None, None), (12, "http://a.example/12", ""),
    (13, "http://a.example/\r\nWARC-Type: x", f"é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc{LONG}"),
    (14, "http://a.example/é", "x" * 300_000), (15, "", "é" * 500), (16, "", "é" * 500), (17, "", "é" * 499),
]


def brute(rows):
    out = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        equal = [i for i, _, other in rows if (other or "").encode() == data]
        revisit = len(data) >= 1000 and page_id != max(equal)
        out.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
                    max(equal) if revisit else None))
    return sorted(out)


def test_pages_come_back_as_captures(spark, tmp_path):
    table = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 as digest", "2 as place")
    table.repartition(3).write.parquet(str(tmp_path / "pages.parquet"))
    assert sorted(map(tuple, wa.archived_pages(spark, str(tmp_path)).collect())) == brute(PAGES)

    wa.write_archives(spark.read.parquet(str(tmp_path / "pages.parquet")), str(tmp_path / "archives"))
    found = {r.metadata[0].fields.get("page_id"): r for r in wa.read_captures(spark, str(tmp_path / "archives")).collect()}
    assert len(found) == len(PAGES)
    for page_id, url, html in PAGES:
        r = found[str(page_id)]
        assert r.request.record_id and len(r.metadata) == 1
        assert r.target_uri == (url.replace("\r", "%0D").replace("\n", "%0A") if url is not None else None)
        assert r.payload is None if r.kind == "revisit" else r.payload == (html or "").encode()


def test_repeated_rows_missing_ids_and_no_rows(spark, tmp_path):
    rows = [(5, "u", LONG), (5, "u", LONG), (None, "v", LONG), (None, None, None), (6, "u", "tiny")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    wa.write_archives(table, str(tmp_path / "odd"))
    found = wa.with_originals(wa.page_captures(spark, str(tmp_path / "odd"))).collect()
    kinds = sorted((str(r.page_id), r.record_type, str(r.refers_to)) for r in found)
    assert kinds == [("5", "response", "None"), ("5", "revisit", "5"), ("6", "response", "None"),
                     ("None", "response", "None"), ("None", "revisit", "5")]
    wa.write_archives(table.limit(0), str(tmp_path / "none"))
    assert wa.page_captures(spark, str(tmp_path / "none")).count() == 0


def made_up_record(kind, own, block, **headers):
    lines = {"WARC-Type": kind, "WARC-Record-ID": own, **{k.replace("_", "-"): v for k, v in headers.items()}}
    text = "".join(f"{k}: {v}\r\n" for k, v in lines.items())
    return f"WARC/1.0\r\n{text}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_archives_of_other_crawlers(spark, tmp_path):
    http = {"Content_Type": "application/http; msgtype=response"}
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"gone").digest()).decode()
    first = (made_up_record("warcinfo", "<i>", b"software: made up")
             + made_up_record("request", "<q>", b"GET / HTTP/1.1\r\nHost: x\r\n\r\n", Content_Type="application/http;msgtype=request")
             + made_up_record("request", "<alone>", b"GET / HTTP/1.1\r\n\r\n", WARC_Concurrent_To="<lost>"))
    second = [made_up_record("response", "<r>", b"HTTP/1.1 200 OK\r\nA: b\r\n c\r\n\r\nbody", WARC_Concurrent_To="<q>", **http),
              made_up_record("metadata", "<m>", b"k: v\r\n", WARC_Concurrent_To="<r>"),
              made_up_record("metadata", "<m2>", b"k: w\r\n", WARC_Concurrent_To="<r>"),
              made_up_record("revisit", "<v>", b"", WARC_Refers_To="<r>", WARC_Payload_Digest=digest)]
    (tmp_path / "a.warc").write_bytes(first)
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, second)))
    found = {r.record_id: r for r in wa.read_captures(spark, str(tmp_path)).collect()}
    assert set(found) == {"<r>", "<v>", "<lost>"}
    assert found["<r>"].payload == b"body" and found["<r>"].response_fields == {"a": "b c"}
    assert found["<r>"].request.fields == {"host": "x"}
    assert sorted(m.fields["k"] for m in found["<r>"].metadata) == ["v", "w"]
    assert found["<v>"].payload_digest == hashlib.sha1(b"gone").hexdigest() and found["<v>"].payload_bytes is None
    assert found["<lost>"].kind is None and found["<lost>"].request.record_id == "<alone>"


def test_a_cut_archive_is_an_error():
    whole = made_up_record("response", "<r>", b"body")
    assert len(list(wa.parsed_records("x", whole, True))) == 1
    with pytest.raises(ValueError, match="cut short"):
        list(wa.parsed_records("x", whole[:-6], True))
