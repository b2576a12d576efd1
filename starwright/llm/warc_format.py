"""Serialize and parse WARC 1.1 records and `.warc.zst` files with an embedded dictionary.

Each file starts with a skippable frame containing a Zstandard dictionary. Each record follows in a
separate frame, so it can be read from its offset using only that dictionary.
"""

import io
import struct
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers of the skippable dictionary frame and of a regular Zstandard frame.
_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)

_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record: header fields with lowercase names, and a content block."""

    fields: dict[str, str]
    block: bytes

    def http(self) -> tuple[dict[str, str], bytes]:
        """Parse the block as an HTTP message and return its header fields and payload."""
        header, _, payload = self.block.partition(_BLANK_LINE)
        return _parse_header_fields(header.split(b"\r\n")[1:]), payload


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32."""
    return b32encode(sha1(content, usedforsecurity=False).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length and omitting None-valued fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def dictionary_frame(dictionary: bytes) -> bytes:
    """Return the file's leading dictionary frame, or empty bytes if there is no dictionary."""
    if not dictionary:
        return b""
    return _DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary


def read_records(file: BinaryIO, offset: int | None = None) -> Iterator[Record]:
    """Yield the records of a seekable file, starting at `offset` if given."""
    file.seek(0)
    header, dictionary = file.read(8), None
    if header[:4] == _DICTIONARY_MAGIC:
        content = file.read(int.from_bytes(header[4:], "little"))
        if content.startswith(_FRAME_MAGIC):
            content = zstandard.decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    file.seek(offset or 0)
    decompressor = zstandard.ZstdDecompressor(dictionary)
    stream = io.BufferedReader(
        decompressor.stream_reader(file, read_across_frames=True, closefd=False)
    )
    while version := stream.readline():
        lines = list(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        fields = _parse_header_fields(lines)
        block = stream.read(int(fields.get("content-length", 0)))
        if not version.startswith(b"WARC/") or stream.read(4) != _BLANK_LINE:
            raise ValueError("a WARC record is damaged or cut off")
        yield Record(fields, block)


def _parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}
