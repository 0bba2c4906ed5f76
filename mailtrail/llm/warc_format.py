"""Encode and lazily parse WARC 1.1 (ISO 28500) records. Reads plain and gzipped files."""

import io
import re
import struct
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with the "sl" (skip length) extra field that some crawlers write. The field stores
# the member size, so a reader can skip a record without decompressing it.
_GZIP_HEADER_PREFIX = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff"
_SKIP_LENGTH_FIELD = b"\x0c\x00sl\x08\x00"
_GZIP_HEADER_BYTES, _GZIP_TRAILER_BYTES = 24, 8
_LINE_BREAK_ESCAPES = {ord(character): quote(character) for character in "\r\n"}
_CHUNK_HEADER_PATTERN = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]{1,8})[^\r\n]*\r\n")
_READ_BUFFER_BYTES = 2**16
MAX_DECOMPRESSED_BYTES = 2**28


class CorruptArchiveError(ValueError):
    """Raised when a WARC file is malformed or truncated."""


def encode_gzip_record(
    headers: Iterable[tuple[str, str | None]], block: bytes
) -> bytes:
    """Encode a record as one gzip member, omitting null headers and percent-encoding line breaks."""
    fields = [
        (name, value) for name, value in headers if name.lower() != "content-length"
    ]
    lines = [f"{name}: {value}" for name, value in fields if value is not None]
    lines = [
        line if line.isprintable() else line.translate(_LINE_BREAK_ESCAPES)
        for line in lines
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    record = header.encode() + block + b"\r\n\r\n"
    compressed = zlib.compress(record, level=4, wbits=-zlib.MAX_WBITS)
    member_bytes = _GZIP_HEADER_BYTES + len(compressed) + _GZIP_TRAILER_BYTES
    sizes = struct.pack("<II", member_bytes, len(record))
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    return _GZIP_HEADER_PREFIX + _SKIP_LENGTH_FIELD + sizes + compressed + trailer


class WarcRecord:
    """A WARC record with parsed headers (names lowercased) and a lazily read content block."""

    def __init__(self, stream: io.BufferedReader):
        self._stream = stream
        self.headers = _parse_header_fields(stream)
        if not self.headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no Content-Length")
        self.unread_bytes = int(self.headers["content-length"])

    def read_http_head(self) -> tuple[int | None, dict[str, str]]:
        """Read the HTTP status and headers, or return `(None, {})` if the block is not HTTP."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, {}
        lines = iter(self._read_line, b"")
        status = next(lines, b"").partition(b" ")[2][:3]
        return int(status) if status.isdigit() else None, _parse_header_fields(lines)

    def read_rest(self) -> bytes:
        return self._read(self.unread_bytes)

    def skip_rest(self) -> None:
        if self.unread_bytes and self._stream.seekable():
            # Read the last byte rather than seeking past it, to detect a truncated file.
            self._stream.seek(self.unread_bytes - 1, io.SEEK_CUR)
            self.unread_bytes = 1
        while self.unread_bytes:
            self._read(min(self.unread_bytes, _READ_BUFFER_BYTES))

    def _read_line(self) -> bytes:
        line = self._stream.readline(self.unread_bytes)
        self.unread_bytes -= len(line)
        return line

    def _read(self, size: int) -> bytes:
        content = self._stream.read(size)
        if len(content) < size:
            raise CorruptArchiveError("a record is cut off")
        self.unread_bytes -= size
        return content


def decode_http_payload(body: bytes, http_headers: Mapping[str, str]) -> bytes:
    """Decode an HTTP body's chunked transfer encoding and compression.

    Some crawlers store the decoded body with the original headers, so a body that fails to decode
    is returned as is. The same applies if it would decompress beyond `MAX_DECOMPRESSED_BYTES`.
    """
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        chunks, offset = [], 0
        while (chunk_header := _CHUNK_HEADER_PATTERN.match(body, offset)) and (
            size := int(chunk_header[1], 16)
        ):
            offset = chunk_header.end() + size
            chunks.append(body[chunk_header.end() : offset])
        body = b"".join(chunks) if chunk_header else body
    if http_headers.get("content-encoding", "").lower() in (
        "gzip",
        "x-gzip",
        "deflate",
    ):
        decompressor = zlib.decompressobj(32 + zlib.MAX_WBITS)
        with suppress(zlib.error):
            decompressed = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
            body = decompressed if decompressor.eof else body
    return body


def scan_records(file: io.BufferedReader) -> Iterator[WarcRecord]:
    """Yield the records of a seekable file. Each is readable only until the iterator advances."""
    member_start = 0
    while header := file.read(_GZIP_HEADER_BYTES):
        file.seek(member_start)
        if not header.startswith(_GZIP_MAGIC):
            yield from _parse_records(file)
            return
        records = _parse_records(io.BufferedReader(_GzipMemberReader(file), 1024))
        if (
            header[:4] == _GZIP_HEADER_PREFIX[:4]
            and header[10:16] == _SKIP_LENGTH_FIELD
        ):
            for record in records:
                yield record
                # If the record was fully read, continue to the member's end to verify the checksum.
                if record.unread_bytes:
                    break
            file.seek(
                member_start
                + max(int.from_bytes(header[16:20], "little"), len(header))
                - 1
            )
            if not file.read(1):
                raise CorruptArchiveError("a gzip member is cut off")
        else:
            yield from records
        member_start = file.tell()


def _parse_records(stream: io.BufferedReader) -> Iterator[WarcRecord]:
    while line := stream.readline(_READ_BUFFER_BYTES):
        if line.startswith(b"WARC/"):
            record = WarcRecord(stream)
            yield record
            record.skip_rest()
        elif line.strip():
            raise CorruptArchiveError(f"a record starts with {line[:20]!r}")


def _parse_header_fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse `name: value` lines up to a blank line. Repeated fields are comma-joined as in HTTP."""
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace").strip(" \t\r\n")
        if not text:
            break
        if line[0] in b" \t" and name:
            fields[name] += " " + text
        else:
            name, _, value = text.partition(":")
            name, value = name.lower(), value.lstrip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member. At EOF, the file is positioned at the next member."""

    def __init__(self, file: io.BufferedReader):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        content = b""
        while not content and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(4096)
            try:
                content = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not content and not compressed:
                raise CorruptArchiveError("a gzip member is cut off")
        buffer[: len(content)] = content
        return len(content)
