from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections import defaultdict
from pathlib import Path

from pagepulse.llm.warc import parse_archive, read_archives, write_archives

PAGES = [
    (1, "http://a.example/", "p" * 99), (2, "http://a.example/2", "p" * 99), (3, None, "q" * 100), (4, "http://b.example/a b\r\nX: y", "q" * 100),
    (5, "", None), (6, "http://c.example/", ""), (7, "http://d.example/", "é\r\n\r\nWARC/1.1\r\n" * 20), (9, "http://d.example/", "é\r\n\r\nWARC/1.1\r\n" * 20),
    (8, "http://e.example/", "q" * 100), (3, None, "q" * 100), (None, None, "q" * 100), (10, "http://f.example/", "\n" * 300_000),
]


def expected(pages, least=100):
    holders = defaultdict(list)
    for page_id, _, html in pages:
        holders[html or ""].append(page_id)
    for page_id, _, html in pages:
        data = (html or "").encode()
        first = min(i for i in [*holders[html or ""], 10**9] if i is not None)
        revisit = len(data) >= least and page_id is not None and page_id != first
        yield page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first if revisit else None


def pages_table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, digest string, refers_to long")


def test_archives_read_back_as_written(spark, scratch):
    write_archives(pages_table(spark, PAGES), f"{scratch}/w")
    found = [tuple(r) for r in read_archives(spark, f"{scratch}/w").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()]
    assert sorted(found, key=repr) == sorted(expected(PAGES), key=repr)


def test_payloads_are_stored_once_with_complete_headers(spark, scratch):
    write_archives(pages_table(spark, PAGES), f"{scratch}/w")
    records = [r for f in Path(f"{scratch}/w").glob("*.gz") for r in parse_archive(gzip.open(f))]
    assert len(records) == len(PAGES)
    assert len({f["warc-record-id"] for f, _ in records}) == len({p[0] for p in PAGES})
    assert all({"warc-type", "warc-record-id", "warc-date", "content-length", "warc-target-uri"} <= set(f) for f, _ in records)
    assert all(not block.partition(b"\r\n\r\n")[2] for fields, block in records if fields["warc-type"] == "revisit")
    assert not any("x" in fields for fields, _ in records)


def test_each_record_is_a_gzip_member(spark, scratch):
    write_archives(pages_table(spark, PAGES).coalesce(1), f"{scratch}/w", records_per_archive=5)
    assert len(list(Path(f"{scratch}/w").glob("*.warc.gz"))) >= 3
    members = 0
    for file in Path(f"{scratch}/w").iterdir():
        assert file.name.endswith((".warc.gz", ".crc"))
        rest = file.read_bytes()
        while rest:
            member = zlib.decompressobj(wbits=31)
            ((fields, block),) = parse_archive(io.BytesIO(member.decompress(rest)))
            assert len(block) == int(fields["content-length"])
            rest = member.unused_data
            members += 1
    assert members == len(PAGES)


def test_archives_of_a_failed_write_are_not_read(spark, scratch):
    write_archives(pages_table(spark, PAGES), f"{scratch}/w")
    folder = Path(f"{scratch}/w")
    (folder / "lost.warc.gz.part").write_bytes(b"cut off")
    assert read_archives(spark, str(folder)).count() == len(PAGES)


def test_no_pages(spark, scratch):
    write_archives(pages_table(spark, []), f"{scratch}/w")
    assert read_archives(spark, f"{scratch}/w").collect() == []
