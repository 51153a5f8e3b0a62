"""Serialize and parse individual WARC records and the HTTP messages they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator

Fields = list[tuple[str, str]]

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_LINE_BREAK = re.compile(r"[\r\n]+")
_FOLD = re.compile(r"\r?\n[ \t]+")


class CorruptArchiveError(ValueError):
    """Raised when part of an archive cannot be parsed as a record."""


def serialize_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialize non-null fields as `name: value` lines, replacing embedded newlines with spaces."""
    lines = (f"{name}: {value}" for name, value in fields if value is not None)
    return "".join(f"{_LINE_BREAK.sub(' ', line)}\r\n" for line in lines).encode()


def serialize_message(
    first_line: str, fields: Iterable[tuple[str, object]], body: bytes = b""
) -> bytes:
    """Serialize a start line, headers and body in the format shared by WARC and HTTP."""
    return b"".join(
        (first_line.encode(), b"\r\n", serialize_fields(fields), b"\r\n", body)
    )


def compress_record(fields: Iterable[tuple[str, object]], block: bytes) -> bytes:
    """Serialize a record as its own gzip member, so a reader can start at any record."""
    record = (
        serialize_message("WARC/1.1", [*fields, ("Content-Length", len(block))], block)
        + b"\r\n\r\n"
    )
    return gzip.compress(record, compresslevel=1, mtime=0)


def parse_fields(raw_fields: bytes) -> Fields:
    """Parse `name: value` lines in order, unfolding continuation lines."""
    unfolded = _FOLD.sub(" ", raw_fields.decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\n"))
    return [(name.strip(), value.strip()) for name, colon, value in parts if colon]


def parse_http(block: bytes) -> tuple[str, Fields, bytes]:
    """Parse an HTTP message into its start line, headers and undecoded body."""
    separator = _BLANK_LINE.search(block)
    head, body = (
        (block[: separator.start()], block[separator.end() :])
        if separator
        else (block, b"")
    )
    first_line, _, headers = head.partition(b"\n")
    return first_line.decode(errors="replace").strip(), parse_fields(headers), body


def iter_records(content: bytes) -> Iterator[tuple[Fields, bytes]]:
    """Yield each record's header and block from a plain or gzipped archive; raise on corruption."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line.strip():
                raise CorruptArchiveError("a record does not start with its version")
    except (OSError, EOFError, zlib.error) as error:
        raise CorruptArchiveError(f"the compression is broken: {error}") from error


def _read_record(stream: io.BufferedIOBase) -> tuple[Fields, bytes]:
    lines = []
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        lines.append(line)
    header = parse_fields(b"".join(lines))
    length = next(
        (value for name, value in header if name.lower() == "content-length"), ""
    )
    if not re.fullmatch("[0-9]{1,18}", length):
        raise CorruptArchiveError("a record has no length")
    chunks, remaining_bytes = [], int(length)
    while remaining_bytes and (chunk := stream.read(min(remaining_bytes, 2**24))):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    if remaining_bytes:
        raise CorruptArchiveError("a record is cut off")
    return header, b"".join(chunks)
