"""Serialize and parse WARC 1.1 records (ISO 28500). Each is a separate gzip member, allowing random access by offset."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

_GZIP_WBITS = 31
_READ_CHUNK_BYTES = 8_192
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"(?P<host>[^/?#]*?)(?::(?P<port>\d*))?(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#|$)"
)
_PRINTABLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))


@dataclass(frozen=True, slots=True)
class WarcRecord:
    """A parsed record. `offset` and `length` locate the compressed record in its file. Header names are lowercase."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes


def serialize_record(headers: dict[str, object], block: bytes, level: int) -> bytes:
    """Serialize and compress one record, omitting headers whose value is None."""
    header_bytes = serialize_headers(
        "WARC/1.1", headers | {"Content-Length": len(block)}
    )
    return zlib.compress(
        b"".join([header_bytes, block, b"\r\n\r\n"]), level, _GZIP_WBITS
    )


def read_records(content: bytes) -> Iterator[WarcRecord]:
    """Yield the records of a file. Raises if a record is corrupt or truncated."""
    view, offset = memoryview(content), 0
    while offset < len(content):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        end = offset
        while not decompressor.eof and end < len(content):
            chunks.append(
                decompressor.decompress(
                    view[end : (end := min(end + _READ_CHUNK_BYTES, len(content)))]
                )
            )
        headers, body = split_message(b"".join(chunks))
        if not decompressor.eof or len(body) != int(headers["content-length"]) + 4:
            raise ValueError(f"the record at offset {offset} is cut off")
        end -= len(decompressor.unused_data)
        yield WarcRecord(offset, end - offset, headers, body[:-4])
        offset = end


def serialize_headers(start_line: str, headers: dict[str, object]) -> bytes:
    """Serialize the start line and headers of a WARC or HTTP message."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its parsed headers and its body."""
    header_bytes, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def compute_labelled_digest(payload: bytes) -> str:
    """Return the base32 SHA-1 digest with a `sha1:` prefix, the conventional format in web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def digest_to_hex(labelled_digest: str) -> str:
    return base64.b32decode(labelled_digest.partition(":")[2]).hex()


def encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters so that the URL is safe in a header."""
    return quote(url, _PRINTABLE_ASCII) if url else "about:blank"


def to_surt_key(uri: str) -> str:
    """Convert a URI to SURT form, which sorts a site's pages together.

    For example, `http://www.a.org/X?b=2&a=1#top` becomes `org,a)/x?a=1&b=2`.
    """
    host, port, path, query = _URL_PATTERN.match(uri.lower()).groups("")
    authority = ",".join(reversed(host.strip(".").split("."))) + (
        "" if port in ("", "80", "443") else f":{port}"
    )
    return f"{authority}){path.rstrip('/') or '/'}" + (
        "?" + "&".join(sorted(query.split("&"))) if query else ""
    )
