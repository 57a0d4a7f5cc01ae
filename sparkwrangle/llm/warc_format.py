"""WARC 1.1 records and the Zstandard framing used in ``.warc.zst`` files.

A file starts with a skippable frame containing a compression dictionary. Each record is then compressed as a separate
frame, which allows random access by offset, while the dictionary recovers most of the compression ratio lost by not
compressing records together.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for compressed frames, skippable frames and the archive's dictionary frame.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

VERSION = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
_RLE_BLOCK_TYPE = 1


class DamagedArchiveError(ValueError):
    """Raised when an archive is truncated, malformed or fails checksum validation."""


class Record(NamedTuple):
    fields: Mapping[str, object]
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialise the record in WARC format, omitting fields whose value is ``None``."""
        lines = "".join(
            [
                f"{name}: {value}\r\n"
                for name, value in self.fields.items()
                if value is not None
            ]
        )
        header = f"{VERSION}\r\n{lines}Content-Length: {len(self.block)}".encode()
        return b"".join([header, BLANK_LINE, self.block, BLANK_LINE])

    @classmethod
    def from_bytes(cls, data: bytes) -> Record:
        """Parse exactly one complete record, lowercasing its field names."""
        header, _, body = data.partition(BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = len(body) - len(BLANK_LINE)
        if not version.startswith("WARC/") or fields.get("content-length") != str(
            length
        ):
            raise DamagedArchiveError("a frame doesn't hold exactly one record")
        return cls(fields, body[:length])


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def train_dictionary(records: list[bytes], max_bytes: int, level: int) -> bytes:
    """Train a Zstandard dictionary of at most ``max_bytes`` bytes from byte sequences common across the records."""
    return zstandard.train_dictionary(
        max_bytes, records, k=256, d=8, level=level
    ).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Compress the dictionary and wrap it in the skippable frame that starts an archive."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack("<II", DICTIONARY_MAGIC, len(compressed)) + compressed


def build_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Build a compressor whose frames include the content size, checksum and dictionary ID, as the format requires."""
    return zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )


def _read_exactly(file: BinaryIO, size: int) -> bytes:
    data = file.read(size)
    if len(data) < size:
        raise DamagedArchiveError("the archive ends within a frame")
    return data


def _read_rest_of_frame(file: BinaryIO, magic: bytes) -> bytes:
    """Read to the end of a frame block by block, since the frame header does not store the compressed size."""
    header = magic + _read_exactly(file, 1)
    header += _read_exactly(file, zstandard.frame_header_size(header) - len(header))
    parts, is_last = [header], False
    while not is_last:
        parts.append(_read_exactly(file, 3))
        block_header = int.from_bytes(parts[-1], "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        block_size = block_header >> 3
        parts.append(
            _read_exactly(file, 1 if block_type == _RLE_BLOCK_TYPE else block_size)
        )
    parts.append(
        _read_exactly(file, 4 * zstandard.get_frame_parameters(header).has_checksum)
    )
    return b"".join(parts)


def read_records(file: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield ``(frame offset, frame length, record)`` for each record, holding only one in memory at a time."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := file.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            if magic == FRAME_MAGIC:
                frame = _read_rest_of_frame(file, magic_bytes)
                yield offset, len(frame), Record.from_bytes(
                    decompressor.decompressobj().decompress(frame)
                )
                offset += len(frame)
            elif magic in SKIPPABLE_MAGICS:
                content = _read_exactly(
                    file, int.from_bytes(_read_exactly(file, 4), "little")
                )
                offset += 8 + len(content)
                if magic == DICTIONARY_MAGIC:
                    if content.startswith(zstandard.FRAME_HEADER):
                        content = (
                            zstandard.ZstdDecompressor()
                            .decompressobj()
                            .decompress(content)
                        )
                    decompressor = zstandard.ZstdDecompressor(
                        zstandard.ZstdCompressionDict(content)
                    )
            else:
                raise DamagedArchiveError("no frame begins here")
    except (DamagedArchiveError, zstandard.ZstdError) as error:
        raise DamagedArchiveError(f"at byte {offset}: {error}") from error
