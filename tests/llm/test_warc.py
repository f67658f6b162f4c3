"""WARC archives: exact round trip, references between equal payloads, selected reads."""

import gzip
import hashlib
from pathlib import Path

from encore.llm import warc

SCHEMA = "page_id long, url string, html string, record_type string"
LONG = "<p>é</p>\r\n\r\n" * 200
PAGES = [(1, "https://a.example/x?q=1 2", LONG), (2, None, LONG), (3, "https://b.example/\r\nX: y", "short"), (4, "u", "short"),
         (5, "u", None), (6, "u", ""), (7, "u", LONG + "."), (None, "u", LONG), (8, "ü", "WARC/1.1\r\n\r\n")]


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)


def test_round_trip(spark, scratch):
    index = warc.write_archives(_frame(spark, PAGES), scratch)
    found = {r.page_id: r for r in warc.read_records(index).collect()}
    assert len(found) == len(PAGES)
    for key, url, html in PAGES:
        payload, r = (html or "").encode(), found[key]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), hashlib.sha1(payload).hexdigest())
        if key in (1, None):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", 2, None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)


def test_archives_are_plain_gzip_and_index_selects_records(spark, scratch):
    index = warc.write_archives(_frame(spark, PAGES), scratch)
    whole = b"".join(gzip.decompress(p.read_bytes()) for p in Path(scratch).glob("*.warc.gz"))
    assert whole.count(b"WARC-Record-ID") == len(PAGES)
    chosen = warc.read_records(index.where("page_id in (3, 8)")).collect()
    assert {r.page_id: bytes(r.payload) for r in chosen} == {3: b"short", 8: b"WARC/1.1\r\n\r\n"}


def test_many_pages_in_small_archives_and_reads(spark, scratch):
    rows = [(i, f"https://x.example/{i}", f"page {i} " * (i % 50)) for i in range(500)]
    index = warc.write_archives(_frame(spark, rows), scratch)
    found = warc.read_records(index.where("page_id % 3 = 0")).collect()
    assert {r.page_id: bytes(r.payload).decode() for r in found} == {i: t for i, _, t in rows if i % 3 == 0}


def test_empty_table(spark, scratch):
    assert warc.read_records(warc.write_archives(_frame(spark, []), scratch)).collect() == []
