"""Derived web-archive records: metadata and plain text for every captured response.

A response record (WARC) holds what a server sent: a status line, headers and a
body.  Two records are derived from each: a ``metadata`` record, JSON about the
capture, the response headers, and the page's title, language and links, and a
``conversion`` record, the page's plain text.  Both name the response in
``WARC-Refers-To``, keep its target address and date, and carry digests of
their own blocks; the metadata also keeps the digests of the source.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RECORD_DDL = (
    "array<struct<record_id string, type string, refers_to string, target_uri string, date string, "
    "content_type string, block_digest string, content_length long, block string>>"
)
_FIELDS = ("record_id", "type", "refers_to", "target_uri", "date", "content_type", "block_digest")
_RECORD_TYPE = pa.list_(
    pa.struct([*((name, pa.string()) for name in _FIELDS), ("content_length", pa.int64()), ("block", pa.string())])
)
_HIDDEN = {"script", "style", "noscript", "template", "head"}
_HEAD_TAGS = {"html", "head", "title", "meta", "link", "base", "script", "style", "noscript", "template"}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "br", "dd", "div", "dl", "dt", "footer", "form", "h1", "h2", "h3",
    "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table", "td", "th", "tr", "ul",
}
_LINKS = {"a": "href", "area": "href", "img": "src", "link": "href", "script": "src", "iframe": "src", "form": "action"}


def digest(block: bytes) -> str:
    """A labelled SHA-1 in base 32, as archive headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


class Page(HTMLParser):
    """Collects a page's visible text, one line per block element, its title, language and links."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.lines, self.title, self.language, self.links = [[]], [], None, []
        self._hidden, self._in_title = [], False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        values = dict(attrs)
        if tag == "html":
            self.language = values.get("lang")
        if values.get(_LINKS.get(tag, "")):
            self.links.append((tag, values[_LINKS[tag]]))
        if tag in _HIDDEN:
            self._hidden.append(tag)
        elif tag not in _HEAD_TAGS and "head" in self._hidden[-1:]:
            # A page may leave its head open: whatever can't stand there closes it.
            self._hidden.pop()
        self._in_title = tag == "title"
        if tag in _BLOCKS:
            self.lines.append([])

    def handle_endtag(self, tag: str) -> None:
        self._in_title = False
        if tag in self._hidden:
            while self._hidden.pop() != tag:
                pass
        if tag in _BLOCKS:
            self.lines.append([])

    def handle_data(self, data: str) -> None:
        if self._in_title:
            self.title.append(data)
        elif not self._hidden:
            self.lines[-1].append(data)

    @property
    def text(self) -> str:
        lines = (" ".join("".join(line).split()) for line in self.lines)
        return "\n".join(line for line in lines if line)


def parse_response(block: str) -> tuple[str, dict[str, str], str]:
    """Status line, headers by lower-case name, and body; what has no status line is all body."""
    if not block.startswith("HTTP/"):
        return "", {}, block
    head, _, body = re.split(r"(\r?\n\r?\n)", block, maxsplit=1) if re.search(r"\r?\n\r?\n", block) else (block, "", "")
    status, *lines = head.splitlines()
    pairs = (line.partition(":") for line in lines if ":" in line)
    return status, {name.strip().lower(): value.strip() for name, _, value in pairs}, body


def _resolved(base: str, link: str) -> str:
    try:
        return urljoin(base, link)
    except ValueError:
        return link


def derive(record_id: str, uri: str | None, date: str | None, block: str | None) -> list[dict]:
    """The metadata and conversion records of a response; only metadata if it is not a page with text."""
    block = block or ""
    status, headers, body = parse_response(block)
    kind = headers.get("content-type", "text/html")
    is_page = "html" in kind.lower()
    page = Page(body if is_page else "")
    text = page.text if is_page else body if kind.lower().startswith("text/") else ""
    about = {
        "source": {
            "record_id": record_id,
            "block_digest": digest(block.encode("utf-8", "surrogatepass")),
            "payload_digest": digest(body.encode("utf-8", "surrogatepass")),
        },
        "http": {"status": status, "headers": headers},
        "page": {
            "title": " ".join("".join(page.title).split()) or None,
            "language": page.language,
            "links": [{"element": tag, "url": _resolved(uri or "", link)} for tag, link in page.links],
        },
    }
    made = [("metadata", "application/json", json.dumps(about, ensure_ascii=False, sort_keys=True))]
    if text:
        made.append(("conversion", "text/plain", text))
    records = []
    for record_type, content_type, content in made:
        encoded = content.encode("utf-8", "surrogatepass")
        records.append(
            {
                # Named after its source, so a rerun makes the same record.
                "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {record_type}')}>",
                "type": record_type,
                "refers_to": record_id,
                "target_uri": uri,
                "date": date,
                "content_type": content_type,
                "block_digest": digest(encoded),
                "content_length": len(encoded),
                "block": content,
            }
        )
    return records


def derived_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of all responses, one row each.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (ISO 8601) and
    ``block``, the text of the response.  Rows without a record id cannot be
    referred to and are left out.  A null block gives metadata only.  Repeated
    rows give repeated records.  Other columns are not used.
    """

    @F.arrow_udf(_RECORD_DDL)
    def convert(ids: pa.Array, uris: pa.Array, dates: pa.Array, blocks: pa.Array) -> pa.Array:
        rows = zip(ids, uris, dates, blocks, strict=True)
        return pa.array([derive(*(value.as_py() for value in row)) for row in rows], _RECORD_TYPE)

    known = responses.where("record_id is not null")
    return known.select(F.inline(convert("record_id", "target_uri", "date", "block")))


def as_warc(records: DataFrame) -> DataFrame:
    """Records in the text form of an archive file: headers, an empty line, the block, two empty lines."""
    headers = [
        ("WARC-Type", "type"),
        ("WARC-Record-ID", "record_id"),
        ("WARC-Refers-To", "refers_to"),
        ("WARC-Target-URI", "target_uri"),
        ("WARC-Date", "date"),
        ("WARC-Block-Digest", "block_digest"),
        ("Content-Type", "content_type"),
        ("Content-Length", "content_length"),
    ]
    # concat() of a null is null, and concat_ws() leaves it out: no header for a missing value.
    lines = [F.concat(F.lit(f"{name}: "), F.col(column).cast("string")) for name, column in headers]
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines)
    return records.select(F.concat(head, F.lit("\r\n\r\n"), "block", F.lit("\r\n\r\n")).alias("value"))
