"""Parse and serialize individual WARC records and decode the HTTP responses they contain."""

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

WARC_VERSION = "WARC/1.1"
RECORD_END = "\r\n\r\n"

# A body that decompresses beyond this limit is treated as a decompression bomb.
MAX_INFLATED_BYTES = 2**28
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

BLANK_LINE = re.compile(rb"\r?\n\r?\n")
CHUNK_SIZE = re.compile(rb"\s*+([0-9A-Fa-f]++)[^\n]*+\n")
CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
# A page has to declare its character set within this many bytes.
CHARSET_SNIFF_BYTES = 1024


class MalformedRecord(ValueError):
    """Raised when a record cannot be parsed or decoded. The message is a short error code."""


@dataclass
class Message:
    """A WARC record or HTTP response: a start line, headers in their original order and case, and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    def __post_init__(self) -> None:
        self._values = {name.lower(): value for name, value in reversed(self.headers)}

    def __getitem__(self, name: str) -> str | None:
        return self._values.get(name.lower())

    def header_values(self) -> dict[str, str | list[str]]:
        """Return header values by name, collecting repeated headers into a list."""
        grouped = {}
        for name, value in self.headers:
            grouped.setdefault(name, []).append(value)
        return {
            name: values if len(values) > 1 else values[0]
            for name, values in grouped.items()
        }


def parse_message(data: bytes) -> Message:
    """Parse a message, splitting at the first blank line. Accepts bare LF line endings and folded headers."""
    head, *body = BLANK_LINE.split(data, maxsplit=1)
    first_line, *lines = head.decode(errors="replace").split("\n")
    headers = []
    for line in lines:
        if line.startswith((" ", "\t")) and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return Message(first_line.strip(), headers, b"".join(body))


def parse_record(data: bytes) -> Message:
    """Parse a WARC record into a message whose body is the content block."""
    record = parse_message(data)
    length = _block_length(record)
    if length is None:
        raise MalformedRecord("not_a_record")
    if len(record.body) < length:
        raise MalformedRecord("truncated_block")
    record.body = record.body[:length]
    return record


def serialize_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting headers with no value."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value]
    head = "\r\n".join([WARC_VERSION, *lines, f"Content-Length: {len(block)}"])
    return (head + RECORD_END).encode() + block + RECORD_END.encode()


def split_records(archive: BinaryIO) -> Iterator[bytes]:
    """Yield the records of an uncompressed archive. Corrupt data up to the next record is yielded separately."""
    lines, in_header = [], False
    for line in archive:
        if line.startswith(b"WARC/"):
            if lines:
                yield b"".join(lines)
            lines, in_header = [], True
        if lines or line.strip():
            lines.append(line)
        if in_header and not line.strip():
            head, in_header = b"".join(lines), False
            if (length := _block_length(parse_message(head))) is not None:
                yield head + archive.read(length) + RECORD_END.encode()
                lines = []
    if lines:
        yield b"".join(lines)


def compute_digest(content: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def is_digest_mismatch(declared_digest: str | None, content: bytes) -> bool:
    """Return whether a hex or Base32 digest fails to match the content. Unknown algorithms return False."""
    algorithm, _, value = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, content).digest()
    return value != actual.hex() and value.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def extract_payload(response: Message) -> bytes:
    """Return the body without chunked transfer encoding. Some crawlers dechunk the body but keep the header."""
    if "chunked" not in (
        response["Transfer-Encoding"] or ""
    ).lower() or not CHUNK_SIZE.match(response.body):
        return response.body
    chunks, offset = [], 0
    while (size_match := CHUNK_SIZE.match(response.body, offset)) and (
        size := int(size_match[1], 16)
    ):
        offset = min(size_match.end() + size, len(response.body))
        chunks.append(response.body[size_match.end() : offset])
    return b"".join(chunks)


def decode_payload(response: Message, payload: bytes) -> str:
    """Decompress and decode by BOM, HTTP header or meta tag, defaulting to UTF-8. Invalid bytes become U+FFFD."""
    content = _decompress_payload(
        payload, (response["Content-Encoding"] or "identity").lower()
    )
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    declarations = (
        (response["Content-Type"] or "").encode() + b" " + content[:CHARSET_SNIFF_BYTES]
    )
    for charset in (
        () if content.startswith(codecs.BOM_UTF8) else CHARSET.findall(declarations)
    ):
        try:
            return content.decode(charset.decode(), "replace")
        except (LookupError, UnicodeError):
            continue
    return content.decode("utf-8-sig", "replace")


def _decompress_payload(payload: bytes, content_encoding: str) -> bytes:
    if content_encoding == "identity":
        return payload
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        raise MalformedRecord("unknown_content_encoding")
    # Try a gzip or zlib header first, then raw DEFLATE, which many servers send as "deflate".
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        try:
            content = zlib.decompressobj(window_bits).decompress(
                payload, MAX_INFLATED_BYTES + 1
            )
        except zlib.error:
            continue
        if len(content) > MAX_INFLATED_BYTES:
            raise MalformedRecord("oversized_content")
        return content
    raise MalformedRecord("damaged_content")


def _block_length(record: Message) -> int | None:
    length = record["Content-Length"] or ""
    return (
        int(length)
        if record.first_line.startswith("WARC/") and re.fullmatch("[0-9]{1,10}", length)
        else None
    )
