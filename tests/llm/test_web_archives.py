"""Archives are read back as they were written, whatever the pages hold and wherever files are split."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest

from usage_lake.llm import web_archives

SCHEMA = "page_id long, url string, html string, start long"
#: A record made up for the test, to stand inside pages.
RECORD = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def pages():
    rng = random.Random(3)
    bits = ["<p>é ", "WARC/1.1\r\n", "WARC/1.", "\r\n\r\n", "WWARC/1.0\r\nContent-Length: 5\r\n\r\nabc\r\n\r\n", RECORD, "text ", "\n"]
    rows = [(i, f"http://x.example/{i} a\r\nb" if i % 7 else None, "".join(rng.choice(bits) for _ in range(rng.choice([0, 1, 3, 40, 300]))), 1)
            for i in range(100)]
    return rows + [(1000 + i, "u", RECORD * 30, None) for i in range(3)] + [(200, None, None, 1), (None, "u", "x", 1), (None, None, None, None)]


def plain(rows):
    ids = {}
    for page, _, html, _ in rows:
        ids.setdefault(html or "", []).append(page)
    for page, _, html, _ in rows:
        data = (html or "").encode()
        last = max((i for i in ids[html or ""] if i is not None), default=None)
        revisit = page is not None and page < last
        yield (page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
               "revisit" if revisit else "response", last if revisit else None)


@pytest.mark.parametrize("split", ["128m", "9k"])
def test_every_page_comes_back_once(spark, tmp_path, split):
    rows = pages()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "pages.parquet"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = web_archives.archive_pages(spark, str(tmp_path))
        assert got.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        assert sorted(map(tuple, got.collect()), key=str) == sorted(plain(rows), key=str)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_other_archives_and_cut_off_records(spark, tmp_path):
    info = "WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 11\r\n\r\nWARC/1.0\r\n\n\r\n\r\n"
    # Made up for the test: the last record states more content than the file holds.
    (tmp_path / "a.warc").write_bytes((info + RECORD + RECORD.replace("3", "99")).encode())
    (tmp_path / "b.warc").write_bytes(("junk" + RECORD).encode())
    got = web_archives.read_archives(spark, str(tmp_path)).orderBy("start").collect()
    assert [(r.start, bytes(r.block)) for r in got] == [(0, b"WARC/1.0\r\n\n"), (len(info), b"abc")]
    assert got[0].head == "WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 11"


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert web_archives.archive_pages(spark, str(tmp_path)).collect() == []
