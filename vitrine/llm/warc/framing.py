"""Record boundary detection for uncompressed archives and those with a gzip member per record."""

import io
import re
import zlib
from collections.abc import Callable
from typing import BinaryIO

from pyarrow import fs

GZIP_MAGIC = b"\x1f\x8b\x08"
PLAIN_MAGIC = b"WARC/"
TRAILER = b"\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n")
FIELD_LINE = re.compile(rb"(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n")
CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,18})[ \t]*\r$", re.I | re.M
)
BUFFER_BYTES = 2**20
INFLATE_BYTES = 2**12


class ArchiveReader(io.BufferedReader):
    """A buffered archive reader that detects compression from the file's magic bytes."""

    def __init__(self, folder: fs.FileSystem, key: str):
        super().__init__(folder.open_input_file(key), BUFFER_BYTES)
        self.size = self.raw.size()
        self._is_compressed = self.read(len(GZIP_MAGIC)) == GZIP_MAGIC

    def find_magic(self, start: int, length: int) -> list[int]:
        """Scan a byte range for magic bytes and return the candidate record offsets."""
        magic = GZIP_MAGIC if self._is_compressed else PLAIN_MAGIC
        self.seek(start)
        matches = re.finditer(re.escape(magic), self.read(length + len(magic) - 1))
        return [start + match.start() for match in matches]

    def successor(self, offset: int) -> int | None:
        """Return the end offset of the record at `offset`, or None if it is malformed."""
        self.seek(offset)
        if self._is_compressed:
            return self._inflate(lambda _: None)
        return self.tell() if _skip_record(self, self.size) else None

    def records_at(self, offset: int) -> tuple[list[tuple[bytes, bytes]], int] | None:
        """Return the header and block of each record at `offset`, and the next offset.

        There is one record unless a gzip member holds several. Return None if any is corrupt.
        """
        self.seek(offset)
        if not self._is_compressed:
            return (
                ([record], self.tell())
                if (record := _read_record(self, self.size))
                else None
            )
        member, records = io.BytesIO(), []
        if (next_offset := self._inflate(member.write)) is None:
            return None
        size = member.tell()
        member.seek(0)
        while member.tell() < size:
            if not (record := _read_record(member, size)):
                return None
            records.append(record)
        return records, next_offset

    def _inflate(self, consume: Callable[[bytes], object]) -> int | None:
        """Decompress one gzip member into `consume`; return its end offset, or None if corrupt."""
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        try:
            while not decompressor.eof and (chunk := self.read(INFLATE_BYTES)):
                consume(decompressor.decompress(chunk))
        except zlib.error:
            return None
        return self.tell() - len(decompressor.unused_data) if decompressor.eof else None


def _skip_record(stream: BinaryIO, size: int) -> tuple[bytes, int] | None:
    """Seek past a record and return its header and block length, or None if it is malformed."""
    if not VERSION_LINE.fullmatch(stream.readline(16)):
        return None
    fields = []
    while FIELD_LINE.fullmatch(line := stream.readline()):
        fields.append(line)
    match = CONTENT_LENGTH.search(header := b"".join(fields))
    if line != b"\r\n" or not match or (length := int(match[1])) > size - stream.tell():
        return None
    stream.seek(stream.tell() + length)
    return (header, length) if stream.read(len(TRAILER)) == TRAILER else None


def _read_record(stream: BinaryIO, size: int) -> tuple[bytes, bytes] | None:
    if not (record_info := _skip_record(stream, size)):
        return None
    header, length = record_info
    stream.seek(stream.tell() - len(TRAILER) - length)
    return header, stream.read(length + len(TRAILER))[:length]
