import gzip
import zlib

import pytest

from reelgraph.llm import warc

PAGE = ("<!DOCTYPE html><html lang='en'><head><title>A &amp; B</title><style>p{}</style></head><body><p>One <b>two</b>"
        "<br>three<!-- no --></p><script>var t='</p>'</script><a href=\"/x?a=1&amp;b=2\">link</a> 1 < 2</body></html>")
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nETag: \"a:b\"\r\n\r\n"


def parsed(record):
    """Header fields and block of a serialised record."""
    head, _, rest = warc.serialised(record.header, record.block).partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and rest[int(fields["Content-Length"]):] == b"\r\n\r\n"
    return fields, rest[:int(fields["Content-Length"])]


def test_records_refer_to_their_response_and_keep_its_headers(spark):
    body = PAGE.encode()
    rows = [("<urn:uuid:1>", "http://a.example/p/", "2026-01-01T00:00:00Z", None, HTTP + body, "extra"),
            ("<urn:uuid:2>", None, None, "sha1:GIVEN", None, None), (None, None, None, None, b"", None)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, payload_digest string, "
                                            "http binary, header string")
    got = {(r.refers_to, r.warc_type): r for r in warc.derive(responses).collect()}
    assert len(got) == 6
    fields, text = parsed(got["<urn:uuid:1>", "conversion"])
    assert text.decode() == "One two\nthree\nlink 1 < 2"
    assert fields["WARC-Refers-To"] == "<urn:uuid:1>" and fields["WARC-Target-URI"] == "http://a.example/p/"
    assert fields["WARC-Source-Payload-Digest"] == warc.digest(body) and fields["WARC-Block-Digest"] == warc.digest(text)
    fields, block = parsed(got["<urn:uuid:1>", "metadata"])
    lines = block.decode().split("\r\n")
    assert 'http-header-etag: "a:b"' in lines and "http-status: HTTP/1.1 200 OK" in lines
    assert "title: A & B" in lines and "language: en" in lines and "outlink: http://a.example/x?a=1&b=2" in lines
    assert got["<urn:uuid:2>", "conversion"].payload_digest == "sha1:GIVEN"
    assert got["<urn:uuid:2>", "conversion"].content_length == 0
    again = {r.record_id for r in warc.derive(responses).collect()}
    assert again == {r.record_id for r in got.values()} and len(again) == 6
    assert warc.derive(responses.limit(0)).count() == 0


def test_field_values_cannot_start_new_fields():
    record = warc.derived_records({"record_id": "<1>", "target_uri": "http://a/\r\nX: y", "date": "", "payload_digest": "",
                                   "http": b""})[0]
    assert "\r\nX: y" not in record[9]


def test_very_long_unclosed_markup_is_read_in_linear_time():
    assert warc.plain_text("<a " * 200_000).count("<a") == 200_000
    assert warc.plain_text("<script>" * 100_000) == ""


def text_of(headers, body):
    """Plain text and payload digest that a response with these headers and body gives."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n" + headers + b"\r\n\r\n" + body
    record = warc.derived_records({"record_id": "<1>", "target_uri": "", "date": "", "payload_digest": "", "http": http})[1]
    return record[10].decode(), record[6]


def chunked(body, size=7):
    pieces = [body[at:at + size] for at in range(0, len(body), size)]
    return b"".join(b"%x;note=1\r\n%s\r\n" % (len(piece), piece) for piece in pieces) + b"0\r\n\r\n"


PACKED = gzip.compress(PAGE[:90].encode()) + gzip.compress(PAGE[90:].encode())


@pytest.mark.parametrize("headers, body", [
    (b"Content-Encoding: gzip", PACKED),
    (b"content-encoding: deflate", zlib.compress(PAGE.encode())),
    (b"Content-Encoding: deflate", zlib.compress(PAGE.encode(), wbits=-15)),
    (b"Content-Encoding: deflate\r\nContent-Encoding: gzip", gzip.compress(zlib.compress(PAGE.encode()))),
    (b"Transfer-Encoding: chunked", chunked(PAGE.encode())),
    (b"Transfer-Encoding: chunked\r\nContent-Encoding: x-gzip", chunked(PACKED)),
    (b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip, br", PAGE.encode()),  # unpacked by the crawler
])
def test_encoded_bodies_give_their_text(headers, body):
    assert text_of(headers, body)[0] == "One two\nthree\nlink 1 < 2"


def test_broken_bodies_give_what_can_be_read():
    lines = "\n".join(f"line {k * k}" for k in range(50_000))
    packed = gzip.compress(lines.encode())
    for body in (packed[:-5000], packed[:-5000] + b"\0" * 5000):
        text = text_of(b"Content-Encoding: gzip", body)[0]
        assert len(text) > 100_000 and lines.startswith(text[:100_000])
    assert text_of(b"Transfer-Encoding: chunked", b"5\r\nfirst\r\nzz\r\nlost")[0] == "first"
    assert text_of(b"Content-Encoding: br", b"\x8b\xff\xfe\x00")[0] == ""
    assert text_of(b"Content-Encoding: gzip", b"")[0] == ""


def test_payload_digest_is_that_of_the_joined_but_still_compressed_body():
    headers = b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
    assert text_of(headers, chunked(PACKED))[1] == warc.digest(PACKED)
