"""List the members of a ZIP file of any size using a few range reads."""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
_MAX_COMMENT_LENGTH = 0xFFFF
_SEE_ZIP64, _ZIP64_FIELD = 0xFFFFFFFF, 1
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800


class ArchiveError(ValueError):
    """Raised when a package or one of its records is corrupt or does not support range reads."""


@dataclass(frozen=True)
class _RecordLayout:
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.fields)

    def is_at(self, data: bytes, offset: int) -> bool:
        return 0 <= offset <= len(data) - self.size and data.startswith(
            self.signature, offset
        )

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not self.is_at(data, offset):
            raise ArchiveError(
                f"a record with the signature {self.signature!r} is missing"
            )
        return struct.unpack_from(self.fields, data, offset + len(self.signature))


# ZIP record layouts. The "x" pad bytes skip unused fields.
_EOCD = _RecordLayout(b"PK\x05\x06", "<6xHIIH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<28xQQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<4xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<22xHH")


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    crc32: int
    size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data.

        Reads the local header, because the central directory does not record its length.
        """
        header = file.read_at(_LOCAL_HEADER.size, self.header_offset)
        return self.header_offset + len(header) + sum(_LOCAL_HEADER.unpack(header))

    def read(self, file: pa.NativeFile) -> bytes:
        """Read a small member fully into memory and verify its CRC-32 checksum."""
        if self.method not in (STORED, DEFLATED):
            raise ArchiveError(
                f"{self.name} has the unknown compression method {self.method}"
            )
        raw = file.read_at(self.size, self.data_offset(file))
        content = (
            zlib.decompress(raw, -zlib.MAX_WBITS) if self.method == DEFLATED else raw
        )
        if zlib.crc32(content) != self.crc32:
            raise ArchiveError(f"{self.name} fails its checksum")
        return content


def read_directory(file: pa.NativeFile) -> dict[str, Member]:
    """Read the central directory and return its members, keyed by name."""
    count, size, offset = _locate_directory(file)
    directory = file.read_at(size, offset)
    position = 0
    members = {}
    for _ in range(count):
        fields = _CENTRAL_HEADER.unpack(directory, position)
        (
            flags,
            method,
            crc32,
            compressed_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = fields
        name_start = position + _CENTRAL_HEADER.size
        extra_start = name_start + name_size
        position = extra_start + extra_size + comment_size
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + extra_size]
        _, compressed_size, header_offset = _apply_zip64_extra(
            [file_size, compressed_size, header_offset], extra
        )
        members[name] = Member(name, method, crc32, compressed_size, header_offset)
    return members


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_LENGTH
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = len(tail)
    # The signature can also appear inside a comment, so require the record's comment to end at EOF.
    while not (
        _EOCD.is_at(tail, pos)
        and pos + _EOCD.size + _EOCD.unpack(tail, pos)[-1] == len(tail)
    ):
        pos = tail.rfind(_EOCD.signature, 0, pos)
        if pos < 0:
            raise ArchiveError("there is no end of a central directory")
    if _ZIP64_EOCD_LOCATOR.is_at(tail, pos - _ZIP64_EOCD_LOCATOR.size):
        (offset,) = _ZIP64_EOCD_LOCATOR.unpack(tail, pos - _ZIP64_EOCD_LOCATOR.size)
        return _ZIP64_EOCD.unpack(file.read_at(_ZIP64_EOCD.size, offset))
    return _EOCD.unpack(tail, pos)[:-1]


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    if _SEE_ZIP64 not in values:
        return values
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD and len(extra) >= 4 + 8 * values.count(_SEE_ZIP64):
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    raise ArchiveError("a member lacks its ZIP64 field")
