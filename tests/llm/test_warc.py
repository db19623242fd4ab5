"""Derived records: linked to their source, and read back whole from WARC files."""

from __future__ import annotations

import gzip
import re
from pathlib import Path

from shopmarts.llm import warc

PAGE = """<!DOCTYPE html><html lang="en"><head><title>A &amp; B</title><style>p{}</style></head><body>
<script>var t = "</p>";</script><!-- <p>gone</p> --><h1>Title</h1><p>One <b>two</b>&nbsp;three<br>four 1 < 2
<a href="/x?a=1&amp;b=2">link</a><p title="a>b">café"""


def records(data: bytes):
    while data:
        head, data = data.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        yield fields, data[:size]
        assert data[size : size + 4] == b"\r\n\r\n"
        data = data[size + 4 :]


def test_text_and_fields():
    assert warc.visible_text(PAGE) == "Title\nOne two three\nfour 1 < 2\nlink\ncafé"
    fields = warc.metadata_fields("http://a.example/y", "Server: s", "sha1:X", PAGE)
    assert fields.split("\r\n")[:-1] == [
        "source-payload-digest: sha1:X", "source-header: Server: s", "title: A & B", "language: en",
        "outlink: http://a.example/x?a=1&b=2",
    ]


def test_head_without_closing_tag():
    head = "<html><head><title>T</title><meta name=a><script>'<p>no'</script>"
    for body in ("<body><p>All of the text", "<p>All of the text", "</head><body>All of the text"):
        assert warc.visible_text(head + body) == "All of the text"


def test_records_survive_the_file(spark, tmp_path):
    pages = [(1, "http://a.example/y", PAGE), (2, None, None), (2, None, None), (3, "http://b.example", "\r\n\r\n" + "x" * 300_000)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    sources = warc.responses_of_pages(table, "2026-01-01T00:00:00Z")
    made = warc.derive_records(sources)
    warc.write_warc(made, str(tmp_path / "out"))
    read = [r for f in Path(tmp_path, "out").glob("*.gz") for r in records(gzip.decompress(f.read_bytes()))]
    assert len(read) == 8
    for fields, block in read:
        assert fields["WARC-Block-Digest"] == warc.digest(block)
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
    assert {f["WARC-Refers-To"] for f, _ in read} == {r["record_id"] for r in sources.collect()}
    assert warc.derive_records(sources.limit(0)).count() == 0
