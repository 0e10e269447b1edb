"""Streaming ARC and WARC readers, and ARC-to-WARC record conversion.

These run inside Spark tasks and process one file and one record at a time.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from typing import BinaryIO, NamedTuple

from pyarrow.fs import FileSystem, LocalFileSystem

from tillwatch.llm.gzip_members import GZIP_MAGIC, GzipMemberReader

# Header line patterns for ARC versions 1 and 2. URLs may contain spaces, although that is invalid.
_ARC_HEADER_PREFIX = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{12,14}) (?P<content_type>\S+(?:; \S+)*) "
)
_ARC_HEADERS = {
    1: re.compile(_ARC_HEADER_PREFIX + rb"(?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        _ARC_HEADER_PREFIX
        + rb"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+) "
        rb"(?P<file_name>\S+) (?P<length>\d{1,18})\r?\n"
    ),
}
_FILEDESC_PREFIX = "filedesc://"
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_MAX_LINE_BYTES = 1 << 20
_READ_BYTES = 1 << 20


class ArcRecord(NamedTuple):
    """A parsed ARC record. ``truncated`` is true if the file ended before the declared length."""

    version: int
    url: str
    ip: str
    date: str
    content_type: str
    block: bytes
    truncated: bool

    @property
    def warc_type(self) -> str:
        if self.url.startswith(_FILEDESC_PREFIX):
            return "warcinfo"
        is_response = self.block.startswith(b"HTTP/") or self.url.startswith("dns:")
        return "response" if is_response else "resource"


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord | None]:
    """Yield the records of an ARC file, with one ``None`` for each corrupt section.

    Header lines are parsed using the version declared in the ``filedesc`` record. After malformed
    content or a decompression error, reading resumes at the next valid header line.
    """
    versions, in_corrupt_section = [2, 1], False
    while True:
        try:
            if not (line := stream.readline(_MAX_LINE_BYTES)):
                return
            if line.isspace():
                continue
            if line.startswith(_FILEDESC_PREFIX.encode()):
                versions = [2, 1]
            record = _parse_arc_record(line, versions, stream)
        except zlib.error:
            record = None
        if record or not in_corrupt_section:
            yield record
        in_corrupt_section = record is None
        if (
            record
            and record.warc_type == "warcinfo"
            and record.block[:2] in (b"1 ", b"2 ")
        ):
            versions = [int(record.block[:1])]


def _parse_arc_record(
    line: bytes, versions: list[int], stream: BinaryIO
) -> ArcRecord | None:
    for version in versions:
        if (header := _ARC_HEADERS[version].fullmatch(line)) and (
            date := _arc_date_to_iso(header["date"])
        ):
            fields = header.group("url", "ip", "content_type")
            url, ip, content_type = (field.decode(errors="replace") for field in fields)
            url = _INVALID_URI_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", url)
            block = _read_up_to(stream, length := int(header["length"]))
            return ArcRecord(
                version, url, ip, date, content_type, block, len(block) < length
            )
    return None


def _arc_date_to_iso(arc_date: bytes) -> str | None:
    """Convert an ARC GMT timestamp to WARC's ISO 8601 format. The oldest files omit seconds."""
    padded = arc_date.decode().ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{padded[:8]}T{padded[8:]}").isoformat() + "Z"
    except ValueError:
        return None


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each WARC record's header fields, keyed by lowercase name, and its content block."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.startswith(b"WARC/"):
            fields = {}
            while line := stream.readline(_MAX_LINE_BYTES).strip():
                name, _, value = line.decode(errors="replace").partition(":")
                fields[name.lower()] = value.strip(" \t")
            yield fields, _read_up_to(stream, int(fields.get("content-length", 0)))


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    # Read in chunks so that an incorrect declared length cannot trigger a huge allocation.
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP headers (empty if absent) and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _END_OF_HEADERS.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(file_name: str, record_no: int) -> str:
    """Return a deterministic record ID, so references stay valid across retries and reruns."""
    return (
        f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'arc:{file_name}#{record_no}')}>"
    )


def to_warc_record(
    record: ArcRecord, warc_record_id: str, original: Mapping[str, str] | None
) -> bytes:
    """Serialize a record as WARC 1.1. Given ``original``, emit a revisit record with no payload."""
    headers, payload = split_http(record.block)
    block, warc_type = (
        (headers, "revisit") if original else (record.block, record.warc_type)
    )
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": warc_record_id,
        "WARC-Date": record.date,
    }
    if warc_type != "warcinfo":
        fields |= {
            "WARC-Target-URI": record.url,
            "WARC-Payload-Digest": digest(payload),
        }
        if record.ip not in ("-", "0", "0.0.0.0"):
            fields["WARC-IP-Address"] = record.ip
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    if record.truncated:
        fields["WARC-Truncated"] = "unspecified"
    fields |= {
        "WARC-Block-Digest": digest(block),
        "Content-Type": (
            "application/http;msgtype=response" if headers else record.content_type
        ),
        "Content-Length": len(block),
    }
    warc_header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (warc_header.encode(), block)


@contextmanager
def opened(location: str) -> Iterator[BinaryIO]:
    """Open a file for reading, decompressing it if it starts with the gzip magic bytes."""
    fs, path = _resolve_filesystem(location)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), _READ_BYTES
    ) as raw:
        is_gzip = raw.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC)
        yield io.BufferedReader(GzipMemberReader(raw), _READ_BYTES) if is_gzip else raw


@contextmanager
def created(location: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success, so failed or retried tasks are safe."""
    fs, path = _resolve_filesystem(location)
    parent_dir = path.rpartition("/")[0]
    fs.create_dir(parent_dir)
    # Spark's file sources skip names that start with a dot.
    temp_path = f"{parent_dir}/.pending-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    if location.startswith(("file:", "/")):
        return LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", location))
