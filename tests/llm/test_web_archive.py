"""Web archives: every page comes back, and each record is a gzip member of its own."""

import base64
import gzip
import hashlib
import zlib

from skyrate.llm import warc

# Made-up pages: copies, an empty and a null payload, text that looks like a record, a repeated row.
PAGES = [
    (3, "http://a/ b", "<p>é</p>", 1), (1, "http://a/c", "<p>é</p>", 1), (2, None, "", 1), (4, "u", None, 1),
    (5, "u", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n", 1), (6, "u", "twice", 1), (6, "u", "twice", 1), (None, "u", "x" * 300_000, 1),
]


def test_pages_survive_the_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, row int").repartition(3)
    pages.write.parquet(f"{tmp_path}/in/pages.parquet")
    rows = warc.archive_table(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    assert sorted((r.page_id or 0, r.payload_bytes) for r in rows) == sorted((i or 0, len((h or "").encode())) for i, _, h, _ in PAGES)
    assert {(r.page_id, r.refers_to) for r in rows if r.record_type == "revisit"} == {(3, 1), (4, 2), (6, 6)}
    assert sum(r.record_type == "response" for r in rows) == 5

    digests = {r.page_id: r.payload_digest for r in rows}
    assert digests == {i: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for i, _, h, _ in PAGES}

    files = {r.file: bytes(r.content) for r in warc.archive_files(spark, f"{tmp_path}/out/archive").collect()}
    index = spark.read.parquet(f"{tmp_path}/out/index").collect()
    assert len({r.id for r in index}) == len(index) == len(PAGES)
    for r in index:
        record = zlib.decompress(files[r.file][r.offset : r.offset + r.length], 31)
        assert record.startswith(b"WARC/1.1\r\n") and b"\r\nWARC-Date: 20" in record and r.id.encode() in record
    assert sum(gzip.decompress(f).count(b"WARC-Record-ID") for f in files.values()) == len(PAGES)

    asked = [r.id for r in index if r.id.endswith((":1>", ":5>"))]
    found = {bytes(r.payload).decode() for r in warc.read_records(spark, f"{tmp_path}/out/archive", f"{tmp_path}/out/index", asked).collect()}
    assert found == {PAGES[1][2], PAGES[4][2]}


def test_payloads_with_many_copies_are_joined_apart(spark, monkeypatch):
    monkeypatch.setattr(warc, "MANY_COPIES", 5)
    pages = spark.createDataFrame([(i, "copy" if i % 2 else f"page {i // 4}") for i in range(40)], "page_id long, html string").repartition(3)
    got = {r.page_id: r.first.page_id for r in warc.find_copies(warc.page_facts(pages)).collect()}
    assert got == {i: 1 if i % 2 else i // 4 * 4 for i in range(40)}


def test_streams_of_several_members_split_into_the_same_records():
    records = [f"WARC/1.1\r\nContent-Length: {n}\r\n\r\n{'x' * n}\r\n\r\n".encode() for n in (0, 5, 3_000_000)]
    whole = b"".join(records)
    for data in (gzip.compress(whole), b"".join(map(gzip.compress, records)), gzip.compress(whole[:70]) + gzip.compress(whole[70:])):
        assert list(warc.split_stream(data)) == records


def test_an_empty_table_gives_no_records(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/in/pages.parquet")
    assert warc.archive_table(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 0
