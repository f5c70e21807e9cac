"""Encoding and parsing of WARC 1.1 records and the HTTP responses they contain."""

import base64
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

RESPONSE = "response"
REVISIT = "revisit"
CONTINUATION = "continuation"

_LINE_END = b"\r\n"
_MAX_LINE_BYTES = 64 * 1024**2
_READ_CHUNK_BYTES = 16 * 1024**2
_LENGTH = re.compile(r"0*([0-9]{1,19})")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:(?:.*,)?[ \t]*chunked[ \t]*\r?$")


class FormatError(ValueError):
    """Raised when a WARC record or its HTTP framing is malformed."""


def base32(digest: bytes) -> str:
    """Encode a digest in base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode one WARC record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def _read_block(stream: BinaryIO, declared_length: str) -> bytes:
    """Read a record block in chunks, so a corrupt length cannot cause an oversized allocation."""
    length_match = _LENGTH.fullmatch(declared_length)
    chunks = []
    remaining = int(length_match[1]) if length_match else 0
    while remaining and (chunk := stream.read(min(remaining, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining or not length_match:
        raise FormatError("a record is cut short or lacks its length")
    return b"".join(chunks)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and block of each record in an archive. Header names are lowercased."""
    while version := stream.readline(_MAX_LINE_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise FormatError("a record does not start with its WARC version")
        headers, name = {}, ""
        while (
            line := stream.readline(_MAX_LINE_BYTES).rstrip().decode(errors="replace")
        ):
            if line[0] in " \t" and name:
                headers[name] += " " + line.lstrip(" \t")
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.lstrip(" \t")
        yield headers, _read_block(stream, headers.get("content-length", ""))


def encode_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Encode a payload as a chunked HTTP response, or only the response head if it is None."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if payload is None:
        return head + _LINE_END
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])
    return head + b"Transfer-Encoding: chunked\r\n\r\n" + body


def decode_response(message: bytes) -> bytes:
    """Extract an HTTP response's payload, stripping any chunk framing, extensions and trailers."""
    blank_line = _HEAD_END.search(message)
    if not blank_line:
        raise FormatError("the HTTP head does not end")
    offset = blank_line.end()
    if not _CHUNKED.search(message, 0, offset):
        return message[offset:]
    chunks = []
    while size_match := _CHUNK_SIZE.match(message, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if message[end : end + len(_LINE_END)] != _LINE_END:
            break
        chunks.append(message[size_match.end() : end])
        offset = end + len(_LINE_END)
    raise FormatError("broken chunked framing")
