"""Serialize, parse and find the boundaries of individual WARC records (ISO 28500)."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

PLAIN_MAGIC = b"WARC/"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 16 + zlib.MAX_WBITS

_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
_RECORD_END = b"\r\n\r\n"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _RECORD_END
    )


def find_record_end(
    stream: BinaryIO, offset: int, file_size: int, compressed: bool
) -> int | None:
    """Return the end offset of the record at ``offset``, or None if no complete record starts there.

    The full content block is never buffered in memory.
    """
    stream.seek(offset)
    if compressed:
        return _find_gzip_member_end(stream)
    if (fields := _read_fields(stream)) is None:
        return None
    end = stream.tell() + int(fields["content-length"]) + len(_RECORD_END)
    if end > file_size:
        return None
    stream.seek(end - len(_RECORD_END))
    return end if stream.read(len(_RECORD_END)) == _RECORD_END else None


def parse_records(
    data: bytes, compressed: bool
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and content block from raw bytes or a gzip member."""
    stream = io.BytesIO(zlib.decompress(data, GZIP_FORMAT) if compressed else data)
    while fields := _read_fields(stream):
        yield fields, stream.read(int(fields["content-length"]))
        stream.read(len(_RECORD_END))


def split_block(fields: Mapping[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a content block into its HTTP header (None if it is not an HTTP message) and raw payload."""
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return None, block
    header, *payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return header.decode("latin-1"), b"".join(payload)


def _read_fields(stream: BinaryIO) -> dict[str, str] | None:
    if not _VERSION_LINE.fullmatch(stream.readline(16)):
        return None
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
        elif ":" in line and line.endswith("\r\n"):
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
        else:
            return None
    return (
        fields
        if re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
        else None
    )


def _find_gzip_member_end(stream: BinaryIO) -> int | None:
    decompressor = zlib.decompressobj(GZIP_FORMAT)
    prefix = b""
    while not decompressor.eof:
        try:
            chunk = stream.read(4096)
            prefix += decompressor.decompress(chunk)[: len(PLAIN_MAGIC) - len(prefix)]
        except zlib.error:
            return None
        if not chunk or not PLAIN_MAGIC.startswith(prefix):
            return None
    return (
        stream.tell() - len(decompressor.unused_data) if prefix == PLAIN_MAGIC else None
    )
