"""Locate ZIP archive members using range reads, without extracting them."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

# ZIP record formats as (signature, layout) pairs. The layouts skip unused fields.
_EOCD = b"PK\x05\x06", struct.Struct("<4s6xHIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<4s4xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<4s28xQQQ")
_CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<4s4xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4s22xHH")

STORED, DEFLATED = 0, 8
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800
_ZIP64_EXTRA, _IN_ZIP64_EXTRA = 0x1, 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF

_READ_CHUNK_BYTES = 1 << 20


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or uses a feature that is incompatible with range reads."""


@dataclass(frozen=True)
class Member:
    """A central directory entry. `size` is the compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data.

        This requires reading the local header, whose extra fields may differ from the central directory's.
        """
        header_size = _LOCAL_HEADER[1].size
        name_size, extra_size = _fields(
            _LOCAL_HEADER, read_range(file, self.header_offset, header_size)
        )
        return self.header_offset + header_size + name_size + extra_size

    def content(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Stream the member's uncompressed content in chunks."""
        if self.method not in (STORED, DEFLATED):
            raise ArchiveError(
                f"{self.name} uses the unknown compression method {self.method}"
            )
        start = self.data_offset(file)
        end = start + self.size
        chunks = (
            read_range(file, pos, min(_READ_CHUNK_BYTES, end - pos))
            for pos in range(start, end, _READ_CHUNK_BYTES)
        )
        return chunks if self.method == STORED else inflate(chunks, -zlib.MAX_WBITS)


def read_members(file: pa.NativeFile) -> list[Member]:
    """Read the central directory entries, located via the EOCD record or its ZIP64 equivalent."""
    count, size, offset = _locate_central_directory(file)
    directory = read_range(file, offset, size)
    pos = 0
    members = []
    for _ in range(count):
        header = _fields(_CENTRAL_HEADER, directory, pos)
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = header
        pos += _CENTRAL_HEADER[1].size
        name = directory[pos : pos + name_size].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ArchiveError(f"{name} is encrypted")
        _, compressed_size, header_offset = _resolve_zip64_values(
            [file_size, compressed_size, header_offset],
            directory[pos + name_size : pos + name_size + extra_size],
        )
        members.append(Member(name, method, compressed_size, header_offset))
        pos += name_size + extra_size + comment_size
    return members


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    """Read exactly `size` bytes starting at `offset`."""
    if offset < 0 or offset + size > file.size():
        raise ArchiveError(f"bytes {offset} to {offset + size} lie outside the file")
    return file.read_at(size, offset)


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress concatenated streams into chunks of bounded size. `window_bits` selects the format, as in zlib."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, _READ_CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()
    if not decompressor.eof:
        raise ArchiveError("a compressed stream is cut short")


def _fields(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple:
    signature, layout = record_format
    if not data.startswith(signature, offset) or offset + layout.size > len(data):
        raise ArchiveError(f"no ZIP record {signature!r} where one should be")
    return layout.unpack_from(data, offset)[1:]


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    eocd_size = _EOCD[1].size
    locator_size = _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_size, tail_size)
    pos = max(len(tail) - eocd_size + len(_EOCD[0]), 0)
    # The signature can also appear in the archive comment. The real EOCD record's comment ends exactly at EOF.
    while (pos := tail.rfind(_EOCD[0], 0, pos)) >= 0:
        *directory_info, comment_size = _fields(_EOCD, tail, pos)
        if pos + eocd_size + comment_size != len(tail):
            continue
        if pos >= locator_size and tail.startswith(
            _ZIP64_LOCATOR[0], pos - locator_size
        ):
            (offset,) = _fields(_ZIP64_LOCATOR, tail, pos - locator_size)
            return _fields(_ZIP64_EOCD, read_range(file, offset, _ZIP64_EOCD[1].size))
        return tuple(directory_info)
    raise ArchiveError("no ZIP end record")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Return the uncompressed size, compressed size and offset, using the ZIP64 extra field for any that overflow."""
    pos = 0
    while _IN_ZIP64_EXTRA in values and pos + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_IN_ZIP64_EXTRA)}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _IN_ZIP64_EXTRA else value
                for value in values
            ]
        pos += 4 + size
    return values
