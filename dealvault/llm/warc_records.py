"""Serialise and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

CRLF = b"\r\n"
HTTP_RESPONSE_PREFIX = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
CHUNKED_ENCODING_PATTERN = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\s*$")
CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
WARC_MAGIC = b"WARC/"
# A gzip member starts with two magic bytes and the deflate method code (RFC 1952). Zero padding may follow a member.
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_PADDING_PATTERN = re.compile(rb"\0*")
GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS
COMPRESSED_STEP_BYTES = 2**13
BUFFER_BYTES = 2**16

Fields = dict[str, object]


class _GzipMemberReader(io.RawIOBase):
    """A reader for concatenated gzip members that, unlike ``gzip.GzipFile``, tracks the current ``start`` offset."""

    def __init__(self, content: bytes, start: int):
        self._content = content
        self._member = zlib.decompressobj(GZIP_WINDOW_BITS)
        self.start = self._position = start

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed:
            if self._member.eof:
                self._position = GZIP_PADDING_PATTERN.match(
                    self._content, self._position
                ).end()
                if self._position == len(self._content):
                    return 0
                self.start, self._member = self._position, zlib.decompressobj(
                    GZIP_WINDOW_BITS
                )
            compressed = self._content[
                self._position : self._position + COMPRESSED_STEP_BYTES
            ]
            decompressed = self._member.decompress(compressed, len(buffer))
            self._position += len(compressed) - len(
                self._member.unused_data or self._member.unconsumed_tail
            )
            if not (compressed or decompressed or self._member.eof):
                raise EOFError("a gzip member is cut off")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def format_record(fields: Fields, block: bytes) -> bytes:
    """Serialise a record as a single gzip member, omitting fields whose value is ``None``."""
    headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        headers.encode(),
        len(block),
        block,
    )
    return gzip.compress(record, compresslevel=1, mtime=0)


def parse_archive(content: bytes) -> Iterator[tuple[Fields, bytes | None]]:
    """Yield ``(fields, block)`` for each record in a plain or gzipped archive, with field names lowercased.

    Each corrupt region yields one ``({}, None)``. Parsing resumes at the next gzip member that starts
    a record or, in a plain archive, at the next version line.
    """
    is_gzipped = content.startswith(GZIP_MAGIC)
    start, in_corrupt_region = 0, False
    while start >= 0:
        stream = _open_at(content, start, is_gzipped)
        try:
            while line := stream.readline():
                if line.strip():
                    start = (
                        stream.raw.start if is_gzipped else stream.tell() - len(line)
                    )
                    yield _parse_record(line, stream)
                    in_corrupt_region = False
            return
        except (ValueError, EOFError, zlib.error):
            if not in_corrupt_region:
                yield {}, None
            start, in_corrupt_region = (
                content.find(GZIP_MAGIC if is_gzipped else WARC_MAGIC, start + 1),
                True,
            )


def format_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"%bTransfer-Encoding: chunked\r\n\r\n%b0\r\n\r\n" % (
        HTTP_RESPONSE_PREFIX,
        body,
    )


def format_response_headers(content_length: int) -> bytes:
    """Return the headers-only HTTP response stored in a revisit record."""
    return b"%bContent-Length: %d\r\n\r\n" % (HTTP_RESPONSE_PREFIX, content_length)


def extract_http_body(message: bytes) -> bytes:
    """Return the raw body of an HTTP message. Raises ``ValueError`` if the headers are unterminated."""
    return message[_find_body_offset(message) :]


def decode_http_payload(message: bytes) -> bytes:
    """Return the HTTP body, decoding any chunked transfer encoding. Raises ``ValueError`` if it is malformed."""
    position = _find_body_offset(message)
    if not CHUNKED_ENCODING_PATTERN.search(message, 0, position):
        return message[position:]
    chunks = []
    while chunk_header := CHUNK_HEADER_PATTERN.match(message, position):
        start = chunk_header.end()
        end = chunk_header.end() + int(chunk_header[1], 16)
        if start == end:
            return b"".join(chunks)
        if message[end : end + len(CRLF)] != CRLF:
            break
        chunks.append(message[start:end])
        position = end + len(CRLF)
    raise ValueError("a chunk does not have its stated size")


def sha1_base32(payload: bytes) -> str:
    return base32(hashlib.sha1(payload, usedforsecurity=False).digest())


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _find_body_offset(message: bytes) -> int:
    if not (header_end := HTTP_HEADER_END_PATTERN.search(message)):
        raise ValueError("the HTTP head does not end")
    return header_end.end()


def _open_at(content: bytes, start: int, is_gzipped: bool) -> BinaryIO:
    if is_gzipped:
        return io.BufferedReader(_GzipMemberReader(content, start), BUFFER_BYTES)
    stream = io.BytesIO(content)
    stream.seek(start)
    return stream


def _parse_record(version_line: bytes, stream: BinaryIO) -> tuple[Fields, bytes]:
    if not version_line.startswith(WARC_MAGIC):
        raise ValueError("a record does not start with its version")
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            raw_name, value = line.split(":", 1)
            name = raw_name.lower()
            fields[name] = value.strip()
    length = int(fields.get("content-length", ""))
    if (
        not 0 <= length < 2**31
        or len(block := stream.read(length)) < length
        or stream.readline().strip()
    ):
        raise ValueError("a block does not have its stated length")
    return fields, block
