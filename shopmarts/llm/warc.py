"""Derive metadata and plain-text records from archived web responses.

For each response record two records are made, as the WARC format defines
them: a ``metadata`` record with what the response says about itself, and a
``conversion`` record with the text that a reader would see. Both name the
response they refer to, its address and its digest.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from urllib.parse import urljoin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.frames import map_batches

# The head is not cut out as a whole: its closing tag may be left out. Besides these elements it has only tags.
HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title)\b.*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE
)
# For metadata the title stays.
HIDDEN_BODY = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template)\b.*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE
)
BLOCK = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre"
    r"""|section|table|td|th|tr|ul)\b(?:[^<>"']|"[^"<]*"|'[^'<]*')*+>""",
    re.IGNORECASE,
)
TAG = re.compile(r"""</?[a-zA-Z!?](?:[^<>"']|"[^"<]*"|'[^'<]*')*+>""")
TITLE = re.compile(r"<title\b[^<>]*>(.*?)</title\s*>", re.DOTALL | re.IGNORECASE)
LANGUAGE = re.compile(r"""<html\b[^<>]*?\blang\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
LINK = re.compile(r"""<a\b[^<>]*?\bhref\s*=\s*(?:"([^"<>]*)"|'([^'<>]*)'|([^\s"'<>]+))""", re.IGNORECASE)

RECORDS = (
    "record_id string, warc_type string, refers_to string, target_uri string, source_digest string, "
    "header string, block string"
)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def one_line(text: str) -> str:
    return " ".join(text.split())


def visible_text(page: str) -> str:
    """The text of an HTML page: one line per block, without markup, scripts or comments."""
    plain = TAG.sub("", BLOCK.sub("\n", HIDDEN.sub(" ", page)))
    lines = (one_line(line) for line in html.unescape(plain).split("\n"))
    return "\n".join(line for line in lines if line)


def absolute(base: str, link: str) -> str:
    try:
        return urljoin(base, link)
    except ValueError:
        return link


def metadata_fields(uri: str, source_headers: str, payload_digest: str, page: str) -> str:
    """Fields of a metadata block: the source's digest and headers, title, language and links."""
    fields = [("source-payload-digest", payload_digest)]
    fields += [("source-header", line) for line in source_headers.splitlines() if line.strip()]
    shown = HIDDEN_BODY.sub(" ", page)
    if found := TITLE.search(shown):
        fields.append(("title", one_line(html.unescape(found[1]))))
    if found := LANGUAGE.search(shown):
        fields.append(("language", found[1]))
    links = (html.unescape(next(x for x in m.groups() if x is not None)) for m in LINK.finditer(shown))
    fields += [("outlink", one_line(absolute(uri, link))) for link in dict.fromkeys(links)]
    return "".join(f"{name}: {value}\r\n" for name, value in fields)


def responses_of_pages(pages: DataFrame, date: str) -> DataFrame:
    """Response records for a table of fetched pages (``page_id``, ``url``, ``html``).

    The record id follows from page id and address, so it is the same in every run.
    """
    name = F.md5(F.concat_ws("\n", F.col("page_id").cast("string"), "url"))
    parts = [F.substring(name, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return pages.select(
        F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.lit(date).alias("date"),
        F.lit("Content-Type: text/html; charset=utf-8").alias("http_headers"),
        F.col("html").alias("payload"),
    )


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for every response.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (as the WARC
    format writes it), ``http_headers`` and ``payload``. ``header`` and
    ``block`` together are the whole record. A NULL payload or header counts as
    empty, a NULL address is left out of the header; repeated responses give
    repeated records.
    """

    def derive(batch):
        out: dict[str, list] = {field.split()[0]: [] for field in RECORDS.split(", ")}
        columns = (batch.column(c).to_pylist() for c in ("record_id", "target_uri", "date", "http_headers", "payload"))
        for source, uri, date, headers, page in zip(*columns):
            page = page or ""
            payload_digest = digest(page.encode("utf-8", "replace"))
            made = (
                ("metadata", "application/warc-fields", metadata_fields(uri or "", headers or "", payload_digest, page)),
                ("conversion", "text/plain; charset=utf-8", visible_text(page)),
            )
            for kind, content_type, block in made:
                data = block.encode("utf-8", "replace")
                own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source}')}>"
                fields = {
                    "WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": source,
                    "WARC-Refers-To-Payload-Digest": payload_digest if kind == "conversion" else None,
                    "WARC-Target-URI": uri and one_line(uri), "WARC-Date": date, "WARC-Block-Digest": digest(data),
                    "Content-Type": content_type, "Content-Length": len(data),
                }
                header = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
                values = own, kind, source, uri, payload_digest, f"WARC/1.1\r\n{header}", data.decode()
                for name, value in zip(out, values):
                    out[name].append(value)
        return out

    return map_batches(responses, derive, RECORDS)


def write_warc(records: DataFrame, folder: str) -> None:
    """Write records as gzipped WARC files, one per partition, in a new folder."""
    text = records.select(F.concat("header", F.lit("\r\n"), "block").alias("value"))
    text.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)
