"""Reading and writing the records of WARC files (ISO 28500) as streams, inside tasks."""

from __future__ import annotations

import base64
import hashlib
import io
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

from pyarrow import fs

VERSION = b"WARC/1.1"
BLANK_LINE = b"\r\n\r\n"

# The standard's name for revisits whose payload equals that of the record they refer to.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# An extension field that carries the page's id through the archive.
PAGE_ID = "Page-ID"

COMPRESSION_LEVEL = 4
GZIP_WBITS = 31


class MalformedArchiveError(ValueError):
    """The file is not a sequence of whole WARC records."""


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


@dataclass(frozen=True)
class Record:
    """Header fields in their order, and the block that they describe."""

    fields: list[tuple[str, str]]
    block: bytes

    @classmethod
    def fresh(
        cls, kind: str, name: str, block: bytes, fields: dict[str, object]
    ) -> Record:
        """A record with an id made from `name`, and the block's digest and length.

        Fields that are `None` are left out.
        """
        record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {name}').urn}>"
        measured = {"WARC-Block-Digest": digest(block), "Content-Length": len(block)}
        every = {"WARC-Type": kind, "WARC-Record-ID": record_id, **fields, **measured}
        stated = [
            (field, str(value)) for field, value in every.items() if value is not None
        ]
        return cls(stated, block)

    def lookup(self) -> dict[str, str]:
        """The fields by their names in lower case."""
        return {field.lower(): value for field, value in self.fields}

    def split(self) -> tuple[bytes, bytes]:
        """The HTTP status and headers with their closing blank line, if any, and the payload."""
        if not self.block.startswith(b"HTTP/"):
            return b"", self.block
        headers, blank, payload = self.block.partition(BLANK_LINE)
        return headers + blank, payload

    def to_bytes(self) -> bytes:
        header = "".join(f"\r\n{field}: {value}" for field, value in self.fields)
        return b"".join([VERSION, header.encode(), BLANK_LINE, self.block, BLANK_LINE])


def read_file(location: str) -> Iterator[Record]:
    """The records of a plain or gzipped file, one at a time."""
    system, path = _resolve_filesystem(location)
    with io.BufferedReader(system.open_input_stream(path), 2**16) as stream:
        for line in stream:
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise MalformedArchiveError(
                    f"{location}: a record begins with {line[:40]!r}"
                )
            fields = list(_read_fields(stream))
            length = Record(fields, b"").lookup().get("content-length", "")
            if not length.isdecimal() or len(block := stream.read(int(length))) < int(
                length
            ):
                raise MalformedArchiveError(
                    f"{location}: a record is cut short or has no length"
                )
            yield Record(fields, block)


def write_file(location: str, records: Iterable[Record], date: str) -> int:
    """Write a `warcinfo` record and the others, each as its own gzip member. Returns their number.

    The file appears whole or not at all, so a task that is repeated leaves the same single file.
    """
    system, path = _resolve_filesystem(location)
    folder, name = posixpath.split(path)
    fields = {
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    about = b"software: halfstar\r\nformat: WARC File Format 1.1\r\n"
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(
        draft, compression=None, buffer_size=2**20
    ) as stream:
        opening = Record.fresh("warcinfo", location, about, fields)
        for n_records, record in enumerate(chain([opening], records)):
            stream.write(
                zlib.compress(record.to_bytes(), COMPRESSION_LEVEL, GZIP_WBITS)
            )
    system.move(draft, path)
    return n_records


def _read_fields(stream: io.BufferedReader) -> Iterator[tuple[str, str]]:
    lines: list[str] = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        is_continuation = line[0] in " \t" and lines
        lines.append(f"{lines.pop()} {line.strip()}" if is_continuation else line)
    for field, _, value in (line.partition(":") for line in lines):
        yield field, value.strip()


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """For a path with its scheme, as Hadoop writes it."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
