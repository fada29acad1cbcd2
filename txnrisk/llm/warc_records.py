"""The WARC 1.1 record format (ISO 28500), and archive files as tasks see them."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

_MAX_LINE_BYTES = 2**20
_BYTES_PER_READ = 2**24


@dataclass(frozen=True)
class WarcRecord:
    """`head` is the version line and the named fields as written, with the blank line after them."""

    head: bytes
    block: bytes

    @classmethod
    def of(cls, fields: Mapping[str, object], block: bytes) -> WarcRecord:
        """A new record; fields whose value is None are left out."""
        named = {**fields, "Content-Length": len(block)}
        lines = [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in named.items() if value is not None),
            "",
            "",
        ]
        return cls("\r\n".join(lines).encode(), block)

    def __bytes__(self) -> bytes:
        return self.head + self.block + b"\r\n\r\n"

    def fields(self) -> dict[str, str]:
        """The fields by lower-case name, with folded lines joined."""
        head = (
            self.head.decode(errors="replace")
            .replace("\r\n", "\n")
            .replace("\n ", " ")
            .replace("\n\t", " ")
        )
        lines = (line.partition(":") for line in head.split("\n")[1:])
        return {name.lower(): value.strip() for name, _, value in lines}

    def payload(self, content_type: str) -> bytes:
        """The block, without its HTTP head if it is an HTTP message."""
        return (
            self.block.partition(b"\r\n\r\n")[2]
            if content_type.startswith("application/http")
            else self.block
        )


def parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """The records of an inflated archive, one at a time. Raises ValueError where the stream stops making sense."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        lines = [line]
        while line.strip():
            lines.append(line := stream.readline())
        head = b"".join(lines)
        length = WarcRecord(head, b"").fields().get("content-length", "")
        if not line or not length.isdecimal():
            raise ValueError("a record's head is cut short or lacks its Content-Length")
        yield WarcRecord(head, _read_exactly(stream, int(length)))


def open_file(uri: str) -> BinaryIO:
    system, path = _locate(uri)
    return system.open_input_file(path)


@contextmanager
def open_atomic_writer(uri: str) -> Iterator[BinaryIO]:
    """Write a file that appears under its name only once it is whole, so a lost task leaves nothing half-written."""
    system, path = _locate(uri)
    system.create_dir(posixpath.dirname(path))
    draft = f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}.draft"
    with system.open_output_stream(
        draft, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    system.move(draft, path)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a fully qualified path as Hadoop writes it."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    pieces = []
    while size and (piece := stream.read(min(size, _BYTES_PER_READ))):
        pieces.append(piece)
        size -= len(piece)
    if size:
        raise ValueError("a record's block is cut short")
    return b"".join(pieces)
