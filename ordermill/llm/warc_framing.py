"""Byte-level framing for web archives: gzip members, WARC records and chunked HTTP bodies."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator

_LINE_END, _BLANK_LINE = b"\r\n", b"\r\n\r\n"
_GZIP_MAGIC, _GZIP_WINDOW = b"\x1f\x8b", 31
_MAX_MEMBER_BYTES = (1 << 24) - 1

_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,10})[ \t]*\r?$")
_IS_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked[ \t]*\r?$")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


def compress(record: bytes) -> bytes:
    """Compress `record` into one or more gzip members, each under 16 MiB uncompressed.

    The limit guarantees that the last byte (the high byte of the gzip size field) is zero.
    """
    offsets = range(0, len(record), _MAX_MEMBER_BYTES)
    return b"".join(
        zlib.compress(record[i : i + _MAX_MEMBER_BYTES], 1, _GZIP_WINDOW)
        for i in offsets
    )


def split_records(content: bytes) -> Iterator[tuple[str, bytes | None]]:
    """Yield `(header, block)` for each record in a plain or gzipped WARC file.

    On corrupt input, parsing stops and a final `("", None)` entry is yielded.
    """
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    header_lines: list[bytes] = []
    try:
        for line in stream:
            if line.strip():
                header_lines.append(line)
            elif header_lines:
                header = b"".join(header_lines)
                length_match = _CONTENT_LENGTH.search(header)
                if not (length_match and header.startswith(b"WARC/")):
                    break
                block = stream.read(int(length_match[1]))
                if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
                    break
                yield header.decode(errors="replace"), block
                header_lines = []
    except (OSError, EOFError, zlib.error):
        header_lines.append(b"")
    if header_lines:
        yield "", None


def http_payload(message: bytes | None) -> bytes | None:
    """Return the HTTP body with any chunked transfer encoding decoded, or None if malformed."""
    header, separator, body = (message or b"").partition(_BLANK_LINE)
    if not separator:
        return None
    if not _IS_CHUNKED.search(header):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        chunk_end = size_match.end() + int(size_match[1], 16)
        if chunk_end == size_match.end():
            return b"".join(chunks)
        if not body.startswith(_LINE_END, chunk_end):
            break
        chunks.append(body[size_match.end() : chunk_end])
        offset = chunk_end + len(_LINE_END)
    return None
