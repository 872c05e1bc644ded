"""Derivatives of web archives: metadata and plain-text records for WARC responses.

Each response record gives two records that name it in ``WARC-Refers-To``: a
``metadata`` record with the response's own headers and digests, and a
``conversion`` record with the page's text.  Their ids follow from the response's
id, so a rerun gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from barwright.llm.main_text import blocks_of, read_page
from barwright.session import ensure_checkpoint_dir

DERIVATIVES = ("type string, record_id string, refers_to string, target_uri string, date string, block_digest string, "
               "payload_digest string, text string, record binary")


def split_headers(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, header fields in order, and the rest of a WARC record or an HTTP message."""
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    return first, [(k.strip(), v.strip()) for k, _, v in (line.partition(":") for line in lines) if k.strip()], rest


def field(fields: list[tuple[str, str]], name: str) -> str | None:
    return next((v for k, v in fields if k.lower() == name.lower()), None)


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


_CHUNK = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


def unchunked(body: bytes) -> bytes:
    """A body without its transfer chunks.  Archives often keep the header of chunked bodies but join their chunks: these stay."""
    parts, at = [], 0
    while m := _CHUNK.match(body, at):
        end = m.end() + int(m[1], 16)
        if not parts and body[end : end + 2] not in (b"\r\n", b""):
            return body
        parts.append(body[m.end() : end])
        at = end + 2 if end > m.end() else len(body)
    return b"".join(parts) if parts else body


def inflated(body: bytes, encoding: str) -> bytes:
    """A compressed body: gzip of any number of members, or deflate with or without a header.  Damaged parts are skipped."""
    for form in (47, -15) if encoding == "deflate" else (47,):
        parts, rest = [], body
        try:
            while rest:
                stream = zlib.decompressobj(form)
                parts.append(stream.decompress(rest))
                rest = stream.unused_data
        except zlib.error:
            pass
        if parts:
            return b"".join(parts)
    return b""


def body_text(fields: list[tuple[str, str]], body: bytes) -> str:
    """An HTTP body as text, without its transfer and content encodings."""
    if "chunked" in (field(fields, "Transfer-Encoding") or "").lower():
        body = unchunked(body)
    encoding = (field(fields, "Content-Encoding") or "").lower()
    if encoding in ("gzip", "x-gzip", "deflate"):
        body = inflated(body, encoding)
    charset = re.search(r"charset=[\"']?([\w-]+)", field(fields, "Content-Type") or "")
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def record(kind: str, source: list[tuple[str, str]], name: str, content_type: str, block: bytes) -> tuple[str, str, bytes]:
    """Id, block digest and bytes of a record about the one with the header ``source``; the id follows from ``name``."""
    origin = field(source, "WARC-Record-ID") or ""
    own_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {name}')}>"
    digest = sha1(block)
    fields = [("WARC-Type", kind), ("WARC-Record-ID", own_id), ("WARC-Refers-To", origin),
              ("WARC-Target-URI", field(source, "WARC-Target-URI")), ("WARC-Date", field(source, "WARC-Date")),
              ("WARC-Block-Digest", digest), ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v)
    return own_id, digest, f"WARC/1.0\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def derivatives(data: bytes) -> list[tuple]:
    """The rows that one archived record gives."""
    version, source, rest = split_headers(data)
    length = field(source, "Content-Length") or ""
    if not version.startswith("WARC/") or (field(source, "WARC-Type") or "").lower() != "response" or not length.isdecimal():
        return []
    block = rest[: int(length)]
    status, headers, body = split_headers(block)
    payload_digest = field(source, "WARC-Payload-Digest") or sha1(body)
    about = {"warc": source, "status": status, "http": headers, "payload_digest": payload_digest,
             "block_digest": field(source, "WARC-Block-Digest") or sha1(block), "complete": len(block) == int(length)}
    text = blocks_of(read_page(body_text(headers, body)))
    # Responses without an id are told apart by all they hold.
    name = field(source, "WARC-Record-ID") or sha1(data)
    rows = []
    for kind, content_type, content in (("metadata", "application/json", json.dumps(about, ensure_ascii=False)), ("conversion", "text/plain", text)):
        own_id, digest, made = record(kind, source, name, content_type, content.encode("utf-8", "replace"))
        rows.append((kind, own_id, field(source, "WARC-Record-ID"), field(source, "WARC-Target-URI"), field(source, "WARC-Date"),
                     digest, payload_digest, content, made))
    return rows


def derive(records: DataFrame) -> DataFrame:
    """Derive metadata and conversion records from archived records (column ``record``, binary).

    Returns type, record_id, refers_to, target_uri, date, block_digest,
    payload_digest (of the response), text (the content) and record (the whole
    record, ready to be written), two rows per response.  Records of other types,
    missing ones and bytes that are no record give none.  A record that is cut short
    is used as far as it goes and marked as incomplete.  Repeated records give
    repeated rows.
    """
    ensure_checkpoint_dir(records.sparkSession)
    columns = [c.split()[0] for c in DERIVATIVES.split(", ")]

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = [row for data in batch["record"].iloc[first : first + 500] if data is not None for row in derivatives(bytes(data))]
                yield pd.DataFrame(rows, columns=columns)

    return records.select("record").mapInPandas(build, DERIVATIVES)
