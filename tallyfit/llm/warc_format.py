"""Parse and serialise WARC records (ISO 28500): version line, header fields and content block."""

import base64
import hashlib
import re
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_RECORD_TERMINATOR = b"\r\n\r\n"
_MAX_HEADER_BYTES = 64 << 20
_READ_BYTES = 1 << 20
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


class Record(NamedTuple):
    """A WARC record: raw header (``head``), ``fields`` by lower-case name, and content block."""

    head: bytes
    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        return b"".join([self.head, self.block, _RECORD_TERMINATOR])

    def payload(self) -> bytes:
        """Return the content block, stripping the status line and headers of an HTTP message."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return self.block
        separator = _HTTP_HEADER_END.search(self.block)
        return self.block[separator.end() :] if separator else b""


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in upper-case Base32, following the WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting null fields and percent-encoding control characters in values."""
    non_null = {name: str(value) for name, value in fields.items() if value is not None}
    lines = [
        f"{name}: {_CONTROL_CHARS.sub(_percent_encode, value)}"
        for name, value in non_null.items()
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _RECORD_TERMINATOR, block, _RECORD_TERMINATOR])


def read_record(stream: BinaryIO) -> Record | None:
    """Read the next record from a decompressed stream, or return None at EOF."""
    line = stream.readline(_MAX_HEADER_BYTES)
    while line in (b"\r\n", b"\n"):
        line = stream.readline(_MAX_HEADER_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not start with a WARC version")

    header, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(_MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
        header += line
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("the fields of a record do not end")
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".lstrip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    header += line

    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise CorruptArchiveError("a record has no valid Content-Length")
    return Record(bytes(header), fields, _read_exactly(stream, int(length)))


def _percent_encode(match: re.Match) -> str:
    return quote(match[0])


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _READ_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError("a record is shorter than its Content-Length")
        length -= len(chunks[-1])
    return b"".join(chunks)
