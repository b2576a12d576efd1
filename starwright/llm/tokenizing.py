"""Cached batch tokenisation that produces the same ids as the `tokenizers` library, but faster.

Byte-level BPE never merges across the boundaries of its split pattern. Texts are therefore split at
positions guaranteed to be such boundaries, and each distinct piece is encoded only once. For other
tokenizers, texts are encoded without splitting.
"""

import json
import os
from array import array
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_REMEMBERED_PIECES = 750_000
_MAX_CACHED_LENGTH = 40
_PIECE_BATCH_SIZE = 2000

# Cache pieces in Arrow arrays, since Python objects use several times as much memory.
_ENCODED_PIECES_SCHEMA = pa.schema(
    {"piece": pa.large_string(), "ids": pa.large_binary()}
)

_BEFORE, _BETWEEN = 1, 2


class Encoder:
    """A caching tokenizer built from a JSON string. It adds no special tokens or padding."""

    def __init__(self, definition: str) -> None:
        self._cuts = _find_safe_token_boundaries(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _ENCODED_PIECES_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's end offset. Null is treated as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        text_offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        data = texts.buffers()[2] or pa.py_buffer(b"")
        piece_offsets = self._piece_bounds(np.frombuffer(data, np.uint8), text_offsets)
        pieces = pa.LargeStringArray.from_buffers(
            len(piece_offsets) - 1, pa.py_buffer(piece_offsets), data
        )
        pieces = pieces.dictionary_encode()
        _, id_offsets, ids = (
            self._lookup(pieces.dictionary).take(pieces.indices).buffers()
        )
        ends = (
            np.frombuffer(id_offsets, np.int64)[
                np.searchsorted(piece_offsets, text_offsets[1:])
            ]
            // 4
        )
        return np.frombuffer(ids or b"", np.uint32, ends[-1]), ends

    def _piece_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        data = data[text_offsets[0] : text_offsets[-1]]
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts is not None and len(data):
            boundary_types = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
            is_boundary[:-2] = boundary_types == _BEFORE
            is_boundary[1:-1] |= boundary_types == _BETWEEN
        is_boundary[text_offsets - text_offsets[0]] = True
        return np.flatnonzero(is_boundary) + text_offsets[0]

    def _lookup(self, pieces: pa.Array) -> pa.Array:
        if len(self._known) > _REMEMBERED_PIECES:
            # Frequent pieces tend to appear early, so keep the older half of the cache.
            self._known = self._known.slice(0, _REMEMBERED_PIECES // 2)
        # Build the hash table from only the requested pieces, and probe it by scanning the cache.
        hits = self._known.filter(pc.is_in(self._known["piece"], pieces))
        misses = self._encode_pieces(
            pieces.filter(pc.invert(pc.is_in(pieces, hits["piece"])))
        )
        cacheable = misses.filter(
            pc.less_equal(pc.utf8_length(misses["piece"]), _MAX_CACHED_LENGTH)
        )
        if len(cacheable):
            self._known = pa.concat_tables([self._known, cacheable.combine_chunks()])
        encoded = pa.concat_tables([hits, misses])
        return (
            encoded["ids"].take(pc.index_in(pieces, encoded["piece"])).combine_chunks()
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Table:
        chunks = []
        for start in range(0, len(pieces), _PIECE_BATCH_SIZE):
            batch = pieces[start : start + _PIECE_BATCH_SIZE].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [array("I", encoding.ids).tobytes() for encoding in encodings]
            chunks.append(pa.array(ids, pa.large_binary()))
        return pa.table(
            {"piece": pieces, "ids": pa.chunked_array(chunks, pa.large_binary())}
        )


@lru_cache(maxsize=1)
def task_encoder(definition: str) -> Encoder:
    """Return a single-threaded encoder shared by all tasks in a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)


def _find_safe_token_boundaries(definition: dict) -> np.ndarray | None:
    """Build a lookup table of guaranteed token boundaries before or between each pair of bytes.

    Returns None if safe boundaries cannot be determined for this tokenizer.
    """
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or definition["normalizer"]
        or definition["model"].get("dropout")
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(" " in token["content"] for token in added_tokens)
    ):
        return None
    codes = np.arange(256)
    is_alnum = np.array([bytes([code]).isalnum() for code in range(256)])
    # Non-ASCII whitespace starts with one of these bytes in UTF-8.
    is_visible = (codes > 0x20) & ~np.isin(codes, [0xC2, 0xE1, 0xE2, 0xE3])
    boundary_types = np.zeros((256, 256), np.uint8)
    boundary_types[ord(" "), is_visible] = _BEFORE
    boundary_types[np.ix_(is_alnum, ~is_alnum & (codes < 0x80))] = _BETWEEN
    for token in added_tokens:
        for first, second in pairwise(b" " + token["content"].encode()):
            boundary_types[first, second] = 0
    return boundary_types.ravel()
