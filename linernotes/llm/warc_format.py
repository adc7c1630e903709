"""Serialise and parse WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa

# The standard WARC-Profile for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 14
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7F]")


class Record(NamedTuple):
    """A WARC record's header fields and content block."""

    fields: Mapping[str, str | None]
    block: bytes

    def compressed(self) -> bytes:
        """Serialise the record as a gzip member, omitting fields whose value is ``None``."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        lines = [
            f"{name}: {value}" for name, value in fields.items() if value is not None
        ]
        header = "\r\n".join(["WARC/1.1", *lines]).encode()
        return zlib.compress(
            _BLANK_LINE.join([header, self.block, b""]), _COMPRESSION_LEVEL, _GZIP_WBITS
        )

    def http_parts(self) -> tuple[bytes, bytes]:
        """Split the block into the HTTP header, with its trailing blank line, and the payload."""
        header, separator, payload = self.block.partition(_BLANK_LINE)
        return header + separator, payload


def record_id(archive: str, offset: int) -> str:
    """Return a deterministic record id that is unique to the archive and offset."""
    return f"<{uuid5(NAMESPACE_URL, f'{archive}#{offset}').urn}>"


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the WARC format ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def hex_digest(warc_digest: str | None) -> str | None:
    """Convert a ``sha1:<base32>`` digest to lower-case hex; return ``None`` for other formats."""
    algorithm, _, value = (warc_digest or "").partition(":")
    return (
        base64.b32decode(value).hex()
        if algorithm == "sha1" and len(value) == 32
        else None
    )


def info_record(archive: str, date: str) -> Record:
    """Build the ``warcinfo`` record that starts an archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(archive, 0),
        "WARC-Date": date,
        "WARC-Filename": archive.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: linernotes\r\nformat: WARC File Format 1.1\r\n")


def response_record(
    warc_record_id: str, date: str, page_id: int | None, url: str | None, payload: bytes
) -> Record:
    """Build a ``response`` record that wraps the payload in an HTTP 200 response."""
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": warc_record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_HEADER_CHARS.sub(
            lambda m: quote(m[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": digest(payload),
        "Page-ID": None if page_id is None else str(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    return Record(fields, _BLANK_LINE.join([header % len(payload), payload]))


def revisit_record(
    warc_record_id: str, capture: Record, original: Mapping[str, str]
) -> Record:
    """Build the ``revisit`` record for a duplicate capture, given the original's header row."""
    fields = {
        **capture.fields,
        "WARC-Type": "revisit",
        "WARC-Record-ID": warc_record_id,
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Block-Digest": None,
    }
    header, payload = capture.http_parts()
    if capture.fields["WARC-Type"] == "response":
        fields["WARC-Payload-Digest"] = digest(payload)
    return Record(fields, header)


def _parse_record(content: bytes) -> Record:
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name: value.strip(" \t") for name, _, value in pairs}
    length = int(fields.get("Content-Length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("a gzip member does not hold exactly one WARC record")
    return Record(fields, body[:length])


def read_record_at(file: pa.NativeFile, offset: int, size: int) -> Record:
    """Read the record stored in the given byte range of an archive."""
    return _parse_record(zlib.decompress(file.read_at(size, offset), _GZIP_WBITS))


def iter_records(file: pa.NativeFile) -> Iterator[tuple[int, int, Record]]:
    """Stream an archive as ``(offset, size, record)``. Raise ``ValueError`` if it is truncated."""
    offset = position = 0
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    while buffer := memoryview(file.read(_READ_BYTES)):
        while buffer:
            parts.append(decompressor.decompress(chunk := buffer[:_INFLATE_BYTES]))
            consumed = len(chunk) - len(decompressor.unused_data)
            buffer = buffer[consumed:]
            position = position + consumed
            if decompressor.eof:
                yield offset, position - offset, _parse_record(b"".join(parts))
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                parts = []
                offset = position
    if position > offset:
        raise ValueError("the archive ends inside a record")
