"""Derived WARC records: a metadata and a plain-text conversion record for every HTTP response record.

Both derived records name the response in WARC-Refers-To and keep its target, date and payload digest.  The metadata
record also keeps the response's own HTTP headers, so a reader needs neither the page nor the crawl to know where a
text came from.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame

RECORDS = ("refers_to string, warc_type string, record_id string, target_uri string, date string, content_type string, "
           "payload_digest string, block_digest string, content_length long, header string, block binary")

HIDDEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)")
LINE_BREAK = re.compile(r"(?i)</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|header|footer|nav|pre|blockquote)\b[^<>]*>")
TAG = re.compile(r"<[!/?a-zA-Z][^<>]*>")
TITLE = re.compile(r"(?is)<title\b[^<>]*>([^<]*)")
LANGUAGE = re.compile(r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([\w-]+)""")
LINK = re.compile(r"""(?i)<a\b[^<>]*?\bhref\s*=\s*(?:"([^"<>]*)"|'([^'<>]*)'|([^\s"'<>]+))""")
CHARSET = re.compile(r"(?i)charset\s*=\s*[\"']?([\w.:-]+)")
CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
BLANKS = re.compile(r"[^\S\n]+")


def plain_text(page: str) -> str:
    """Visible text of an HTML page: one line for each block, single spaces, no blank lines."""
    text = TAG.sub("", LINE_BREAK.sub("\n", HIDDEN.sub(" ", page)))
    lines = map(str.strip, BLANKS.sub(" ", html.unescape(text)).split("\n"))
    return "\n".join(filter(None, lines))


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def one_line(value: str) -> str:
    """A header or field value; line breaks in it would start another field."""
    return " ".join(value.split())


def split_response(http: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, header fields and body of an HTTP response."""
    head, _, body = http.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(name.strip(), value.strip()) for name, _, value in (x.partition(":") for x in lines)], body


def joined_chunks(body: bytes) -> bytes:
    """A chunked body as one piece, up to the first chunk that can't be read.

    A body that doesn't begin with a chunk is returned as it is: many crawlers join the chunks but keep the header.
    """
    parts, at = [], 0
    while size := CHUNK_SIZE.match(body, at):
        length = int(size[1], 16)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
        if not length:
            break
    return b"".join(parts) if parts else body


def inflated(body: bytes, window_bits: int) -> bytes:
    """All members of a compressed body, up to the first byte that can't be read."""
    parts, at = [], 0
    while at < len(body):
        member = zlib.decompressobj(window_bits)
        try:
            while at < len(body) and not member.eof:
                parts.append(member.decompress(body[at:at + 65536]))
                at = min(at + 65536, len(body))
        except zlib.error:
            break
        at -= len(member.unused_data)
    return b"".join(parts)


def unpacked(payload: bytes, codings: str) -> bytes:
    """The payload without its content codings, the last applied one first.

    A payload that shows no sign of its coding was unpacked by the crawler and stays as it is.  Codings without a reader
    here (br, zstd, compress) give an empty payload.
    """
    for coding in reversed([name.strip().lower() for name in codings.split(",")]):
        if coding in ("gzip", "x-gzip") and payload.startswith(b"\x1f\x8b"):
            payload = inflated(payload, 31)
        elif coding == "deflate":  # with a zlib header, or bare
            headed = payload[:1] == b"\x78" and int.from_bytes(payload[:2]) % 31 == 0
            payload = inflated(payload, 15 if headed else -15) or payload
        elif coding in ("br", "zstd", "compress", "x-compress"):
            try:
                payload.decode()
            except UnicodeDecodeError:
                return b""
    return payload


def decoded(body: bytes, content_type: str) -> str:
    found = CHARSET.search(content_type)
    try:
        return body.decode(found[1] if found else "utf-8", "replace")
    except LookupError:  # an unknown character set
        return body.decode("utf-8", "replace")


def _record(kind: str, source: dict, payload_digest: str, content_type: str, block: bytes) -> tuple:
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + ' ' + source['record_id'])}>"
    own = digest(block)
    fields = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", source["record_id"]),
              ("WARC-Target-URI", source["target_uri"]), ("WARC-Date", source["date"]),
              ("WARC-Source-Payload-Digest", payload_digest), ("WARC-Block-Digest", own),
              ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    header = "WARC/1.1\r\n" + "".join(f"{name}: {one_line(value)}\r\n" for name, value in fields if value)
    return (source["record_id"], kind, record_id, source["target_uri"], source["date"], content_type, payload_digest,
            own, len(block), header, block)


def derived_records(source: dict) -> list[tuple]:
    """The metadata and conversion record of one response; fields by `RECORDS`."""
    source = {name: value or "" for name, value in source.items()}
    status, headers, body = split_response(bytes(source["http"] or b""))
    fields = {}
    for name, value in headers:
        fields[name.lower()] = f"{fields[name.lower()]}, {value}" if name.lower() in fields else value
    content_type = fields.get("content-type", "")
    if "chunked" in fields.get("transfer-encoding", "").lower():
        body = joined_chunks(body)
    page = decoded(unpacked(body, fields.get("content-encoding", "")), content_type)
    is_html = "html" in content_type.lower() or not content_type
    text = plain_text(page) if is_html else page if content_type.lower().startswith("text/") else ""
    payload_digest = source["payload_digest"] or digest(body)
    fields = [("http-status", status), *((f"http-header-{name.lower()}", value) for name, value in headers)]
    if is_html:
        title, language = TITLE.search(page), LANGUAGE.search(page)
        links = dict.fromkeys(html.unescape(a or b or c).strip() for a, b, c in LINK.findall(page))
        fields += [("title", html.unescape(title[1]) if title else ""), ("language", language[1] if language else "")]
        fields += [("outlink", absolute(source["target_uri"], link)) for link in links]
    block = "".join(f"{name}: {one_line(value)}\r\n" for name, value in fields if value).encode()
    return [_record("metadata", source, payload_digest, "application/warc-fields", block),
            _record("conversion", source, payload_digest, "text/plain; charset=utf-8", text.encode("utf-8", "replace"))]


def absolute(base: str, link: str) -> str:
    """`link` as seen from the page `base`; the two common forms need no parsing."""
    if link.startswith(("http://", "https://")):
        return link
    if link.startswith("/") and "//" not in link and "/." not in link and base.count("/") >= 3:
        return "/".join(base.split("/", 3)[:3]) + link
    try:
        return urljoin(base, link)
    except ValueError:  # such as an unclosed [ in a host
        return link


def derive(responses: DataFrame) -> DataFrame:
    """Two rows, by the columns of `RECORDS`, for every response record.

    `responses` has record_id, target_uri, date, payload_digest (strings) and http (binary: status line, headers, blank
    line, body); other columns are ignored.  Nulls count as empty: a missing payload digest is computed (of the body
    without its chunks, but still compressed), a missing body gives an empty text.  Chunked and compressed bodies give
    their text, broken ones what can be read before the break.  Ids of derived records follow from the response's id alone, so a repeated run, or a repeated
    row, gives the same records.  `header` and `block`, joined by an empty line, are the record as a WARC file holds it.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in RECORDS.split(", ")]
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at:at + 500].to_dict("records")
                yield pd.DataFrame([record for row in rows for record in derived_records(row)], columns=columns)

    return responses.select("record_id", "target_uri", "date", "payload_digest", "http").mapInPandas(run, RECORDS)


def serialised(header: str, block: bytes) -> bytes:
    """One record as the bytes of a WARC file."""
    return header.encode() + b"\r\n" + bytes(block) + b"\r\n\r\n"
