"""Derivatives of web-archive responses: linked metadata and plain-text conversion records.

For each response this writes two WARC/1.1 records that refer to it: a metadata
record with the page's title, links and HTTP headers as JSON, and a conversion
record with the page's visible text.  Both keep the response's target, date and
payload digest, so each can be traced to the bytes it came from.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every pattern runs on to the end of the page if what it opened is never closed, so no part is read twice.
ATTRIBUTES = r"""(?:[^=>]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+"""
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<hidden>script|style|noscript|template)(?=[\s/>]|\Z){ATTRIBUTES}(?:>.*?)?(?:</(?P=hidden)(?=[\s/>])[^>]*+>?|\Z)
    | <(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES})(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.I | re.S | re.X,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?+""")
BREAKS = frozenset(
    "address article aside blockquote body br dd div dl dt footer form h1 h2 h3 h4 h5 h6 head header hr li main nav ol p "
    "pre section table td th title tr ul".split()
)

SCHEMA = """page_id long, record_type string, record_id string, refers_to string, target_uri string,
    payload_digest string, block_digest string, record binary"""


def digest(block: bytes) -> str:
    """SHA-1 in base 32, as archives label it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def one_line(text: str) -> str:
    return " ".join(html.unescape(text).split())


def target(attributes: str) -> str | None:
    """Value of the first href, or None without one."""
    for name, *values in ATTRIBUTE.findall(attributes):
        if name.lower() == "href":
            return html.unescape("".join(values))
    return None


def read_page(page: str) -> tuple[str, str | None, list[str]]:
    """Visible text of a page, one line per block element, its title and its links in order.

    Scripts, styles, templates and comments are not visible.  The time taken is
    in proportion to the page, whatever tags it leaves open.
    """
    parts, links, title, title_at, at = [], [], None, None, 0
    for tag in MARKUP.finditer(page):
        parts.append(page[at : tag.start()])
        at, name = tag.end(), (tag["name"] or "").lower()
        if not name:
            parts.append(" ")
            continue
        if name in BREAKS:
            parts.append("\n")
        if name == "a" and not tag["close"] and (link := target(tag["attributes"])) is not None:
            links.append(link)
        if name == "title" and not tag["close"] and title_at is None:
            title_at = at
        elif name == "title" and tag["close"] and title_at is not None and title is None:
            title = one_line(page[title_at : tag.start()])
    text = html.unescape("".join([*parts, page[at:]]))
    return "\n".join(filter(None, (" ".join(line.split()) for line in text.split("\n")))), title, links


def http_fields(http_headers: str) -> dict:
    """HTTP status line and header fields of a response."""
    status, *fields = http_headers.strip().split("\r\n")
    headers = [[part.strip() for part in field.split(":", 1)] for field in fields if ":" in field]
    return {"http_status": status or None, "http_headers": headers}


def warc_record(kind: str, content_type: str, block: bytes, headers: list[tuple[str, str]]) -> tuple[str, str, bytes]:
    """Identifier, block digest and bytes of one record.  The identifier follows from its content."""
    own_digest = digest(block)
    name = "\n".join([kind, own_digest, *(value for _, value in headers)])
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
    lines = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", record_id),
        *headers,
        ("WARC-Block-Digest", own_digest),
        ("Content-Type", content_type),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines)
    return record_id, own_digest, head.encode() + b"\r\n" + block + b"\r\n\r\n"


def derivatives(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for every response.

    ``responses`` holds page_id, record_id (of the response), target_uri, date,
    http_headers and payload (the page as text).  Returns two rows each:
    page_id, record_type, record_id, refers_to, target_uri, payload_digest,
    block_digest and record, the bytes of the finished record.  Null headers and
    a null or empty payload count as empty, and still give both records; line
    breaks in a header value become blanks.  A repeated response gives equal
    records again.
    """
    names = ["record_id", "target_uri", "date", "http_headers", "payload"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page_id, *values in zip(batch["page_id"].to_pylist(), *(batch[n] for n in names)):
                source, uri, date, http_headers, payload = (v.as_py() or "" for v in values)
                source, uri, date = (" ".join(v.split()) for v in (source, uri, date))
                payload_digest = digest(payload.encode("utf-8", "replace"))
                linked = [
                    ("WARC-Refers-To", source),
                    ("WARC-Target-URI", uri),
                    ("WARC-Date", date),
                    ("WARC-Payload-Digest", payload_digest),
                ]
                text, title, links = read_page(payload)
                fields = {"title": title, "links": links, **http_fields(http_headers)}
                metadata = json.dumps(fields, ensure_ascii=False).encode("utf-8", "replace")
                for kind, content_type, block in (
                    ("metadata", "application/json", metadata),
                    ("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace")),
                ):
                    record_id, own_digest, record = warc_record(kind, content_type, block, linked)
                    rows.append((page_id, kind, record_id, source, uri, payload_digest, own_digest, record))
            if rows:
                columns = list(zip(*rows))
                types = [pa.int64(), *[pa.string()] * 6, pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    ["page_id", "record_type", "record_id", "refers_to", "target_uri"]
                    + ["payload_digest", "block_digest", "record"],
                )

    texts = [F.col(name).cast("string") for name in names]
    return responses.select(F.col("page_id").cast("long"), *texts).mapInArrow(build, SCHEMA)


def page_responses(pages: DataFrame, date: str) -> DataFrame:
    """Stored pages (page_id, url, html) as the responses they were fetched with.

    The table keeps no HTTP headers, so those state what is known: success, and
    HTML of this length.  The identifier follows from page_id and url.
    """
    key = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), F.col("url")))
    dashed = F.regexp_replace(key, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-3$3-a$4-$5")
    length = F.coalesce(F.octet_length("html"), F.lit(0)).cast("string")
    return pages.select(
        "page_id",
        F.concat(F.lit("<urn:uuid:"), dashed, F.lit(">")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.lit(date).alias("date"),
        F.concat(
            F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), length, F.lit("\r\n")
        ).alias("http_headers"),
        F.col("html").alias("payload"),
    )
