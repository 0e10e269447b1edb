"""Read gzipped web archives, which store each record as a separate gzip member."""

import io
import zlib
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Bytes read past the end of a member are copied, so keep reads near the size of a compressed page.
_READ_BYTES = 16 << 10


class GzipMemberReader(io.RawIOBase):
    """Stream that decompresses concatenated gzip members, skipping zero padding between them.

    Reading corrupt data raises ``zlib.error``; the following read resumes at the next member.
    """

    def __init__(self, fileobj: BinaryIO):
        self._packed = fileobj
        self._ahead = b""
        self._member = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            content = self._unpack(len(buffer))
        except zlib.error:
            self._skip_to_next_member()
            raise
        buffer[: len(content)] = content
        return len(content)

    def _unpack(self, max_bytes: int) -> bytes:
        """Return up to ``max_bytes`` of decompressed data, or empty bytes at EOF."""
        while True:
            self._ahead = self._ahead or self._packed.read(_READ_BYTES)
            at_eof = not self._ahead
            if self._member is None:
                if at_eof:
                    return b""
                self._ahead = self._ahead.lstrip(b"\0")
                if not self._ahead:
                    continue
            decompressor = self._member or zlib.decompressobj(_GZIP_WBITS)
            content = decompressor.decompress(self._ahead, max_bytes)
            self._ahead = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self._member = None if decompressor.eof else decompressor
            if content:
                return content
            if at_eof and not decompressor.eof:
                raise zlib.error("the file ends inside a gzip member")

    def _skip_to_next_member(self) -> None:
        buffer = self._ahead[1:]
        while GZIP_MAGIC not in buffer and (chunk := self._packed.read(_READ_BYTES)):
            buffer = buffer[-len(GZIP_MAGIC) :] + chunk
        _, magic, rest = buffer.partition(GZIP_MAGIC)
        self._ahead, self._member = magic + rest, None
