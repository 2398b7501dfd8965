"""The WARC 1.1 record format (ISO 28500), and access to archive files from inside a task."""

import os
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

RECORD_END = b"\r\n\r\n"
MAX_HEADER_BYTES = 2**24
_CHUNK_BYTES = 2**20


class MalformedArchive(ValueError):
    """The stream stops being a sequence of whole WARC records."""


class Header(NamedTuple):
    """The bytes of a record up to its block, and its fields by lower-case name."""

    raw: bytes
    fields: dict[str, str]

    @property
    def block_bytes(self) -> int:
        return int(self.fields["content-length"])


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """A whole record. Null fields are left out and control characters are percent-encoded."""
    lines = ["WARC/1.1"]
    for name, value in {**fields, "Content-Length": len(block)}.items():
        if value is not None:
            line = f"{name}: {value}"
            if not line.isprintable():
                line = re.sub(r"[\x00-\x1f\x7f]", lambda found: quote(found[0]), line)
            lines.append(line)
    return b"".join(("\r\n".join(lines).encode(), b"\r\n\r\n", block, RECORD_END))


def read_header(stream: BinaryIO) -> Header | None:
    """Read up to the block of the next record; None at the end of the stream."""
    while (line := stream.readline(MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedArchive(f"a record starts with {line[:20]!r}")
    raw = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        line = stream.readline(MAX_HEADER_BYTES)
        raw += line
        if not line or len(raw) > MAX_HEADER_BYTES:
            raise MalformedArchive("a header does not end")
    fields = parse_fields(raw)
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        raise MalformedArchive("a record has no length")
    return Header(bytes(raw), fields)


def read_block(stream: BinaryIO, header: Header) -> Iterator[bytes]:
    """The block that follows a header, in chunks, so that its size does not matter."""
    missing = header.block_bytes
    while missing:
        chunk = stream.read(min(missing, _CHUNK_BYTES))
        if not chunk:
            raise MalformedArchive("a record is cut off")
        missing -= len(chunk)
        yield chunk


def parse_fields(head: bytes) -> dict[str, str]:
    """The fields after the first line of a WARC or HTTP header, with folded lines joined."""
    lines = re.sub(
        r"\n[ \t]+", " ", head.decode(errors="replace").replace("\r", "")
    ).split("\n")
    fields = (line.partition(":") for line in lines[1:])
    return {name.lower(): value.strip(" \t") for name, colon, value in fields if colon}


def open_file(location: str) -> pa.NativeFile:
    system, path = _resolve_filesystem(location)
    return system.open_input_file(path)


@contextmanager
def publish_file(location: str) -> Iterator[pa.NativeFile]:
    """Write under a hidden name and rename on success, so that a lost task leaves no half file."""
    system, path = _resolve_filesystem(location)
    draft = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with system.open_output_stream(
        draft, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    system.move(draft, path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Locations are written as Hadoop writes them, without percent-encoding."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), os.path.abspath(
            re.sub(r"^file:(//)?", "", location)
        )
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", location), safe=":/@")
    )
