"""A file format for fixed-width, bit-packed token ids with random access.

All numbers are little-endian, and ids are packed least significant bit first.

    blocks          `block_ids` ids each; the last is zero-padded to a multiple of 64 ids
    block offsets   int64: the byte offset of each block, then the end of the last block
    document bounds int64: the token offset of each document, then the total token count
    document ids    int64, then one validity byte per document (0 if its id is null)
    footer          int64 token and document counts, int32 `block_ids` and bit width, then `MAGIC`
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

MAGIC = b"TOKPACK1"
BLOCK_IDS = 65_536

_FOOTER = struct.Struct("<qqii8s")


def pack(token_ids: np.ndarray, bits: int) -> bytes:
    """Pack token ids at `bits` bits each. Each group of 64 ids fills `bits` 64-bit words."""
    lanes = (
        np.pad(token_ids, (0, -len(token_ids) % 64))
        .reshape(-1, 64)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * bits, 64)
        words[word] |= values << shift
        if shift + bits > 64:
            words[word + 1] |= values >> (64 - shift)
    return words.T.tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Decode the output of `pack` into token ids, including any padding."""
    words = np.ascontiguousarray(np.frombuffer(packed, "<u8").reshape(-1, bits).T)
    lanes = np.empty((64, words.shape[1]), "<u4")
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        values = words[word] >> shift
        if shift + bits > 64:
            values |= words[word + 1] << (64 - shift)
        lanes[lane] = values & ((1 << bits) - 1)
    return lanes.T.ravel()


class PackedWriter:
    """Writes documents to a stream, buffering less than one block of token ids between calls."""

    def __init__(self, stream: BinaryIO, bits: int) -> None:
        self._stream, self._bits = stream, bits
        self._waiting = np.empty(0, np.uint32)
        self._offsets = [0]
        self._bounds = [np.zeros(1, np.int64)]
        self._doc_ids = []
        self.documents = self.tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, end_offsets: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and each document's end offset."""
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._bounds.append(self.tokens + end_offsets)
        self.documents += len(doc_ids)
        self.tokens += len(token_ids)
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= BLOCK_IDS:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the indexes and footer."""
        if len(self._waiting):
            self._write_block()
        doc_ids = pa.chunked_array(self._doc_ids, pa.int64())
        index = np.concatenate(
            [self._offsets, *self._bounds, doc_ids.fill_null(0).to_numpy()]
        )
        self._stream.write(index.astype("<i8").tobytes())
        self._stream.write(doc_ids.is_valid().to_numpy().tobytes())
        self._stream.write(
            _FOOTER.pack(self.tokens, self.documents, BLOCK_IDS, self._bits, MAGIC)
        )

    def _write_block(self) -> None:
        block = pack(self._waiting[:BLOCK_IDS], self._bits)
        self._waiting = self._waiting[BLOCK_IDS:]
        self._stream.write(block)
        self._offsets.append(self._offsets[-1] + len(block))


class PackedReader:
    """Reads any range of token ids from a seekable file, loading only the blocks it spans."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        footer_offset = file.seek(0, 2) - _FOOTER.size
        footer = self._read(max(footer_offset, 0), _FOOTER.size)
        if footer_offset < 0 or not footer.endswith(MAGIC):
            raise ValueError("not a complete file of packed token ids")
        self.tokens, num_docs, self._block_ids, self.bits, _ = _FOOTER.unpack(footer)
        num_blocks = -(-self.tokens // self._block_ids)
        validity_offset = 8 * (num_blocks + 2 * num_docs + 2)
        index = self._read(
            footer_offset - validity_offset - num_docs, validity_offset + num_docs
        )
        self._offsets, self.bounds, doc_ids = np.split(
            np.frombuffer(index[:validity_offset], "<i8"),
            [num_blocks + 1, num_blocks + num_docs + 2],
        )
        self.doc_ids = pa.array(
            doc_ids, mask=~np.frombuffer(index[validity_offset:], bool)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids from position `start` (inclusive) to `stop` (exclusive)."""
        if not 0 <= start <= stop <= self.tokens:
            raise IndexError(f"the file has {self.tokens} ids")
        first_block = start // self._block_ids
        start_byte, end_byte = self._offsets[
            [first_block, -(-stop // self._block_ids)]
        ].tolist()
        token_offset = first_block * self._block_ids
        return unpack(self._read(start_byte, end_byte - start_byte), self.bits)[
            start - token_offset : stop - token_offset
        ]

    def document(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index."""
        return self.ids(self.bounds[doc_index], self.bounds[doc_index + 1])

    def _read(self, position: int, size: int) -> bytes:
        self._file.seek(position)
        return self._file.read(size)
