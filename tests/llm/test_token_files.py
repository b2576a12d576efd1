"""Tests that token files round-trip exactly and token ids match the reference tokenizer."""

import io
import tracemalloc
from functools import cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starwright.llm import token_files, tokenizing
from starwright.llm.packing import BLOCK_IDS, PackedReader, PackedWriter, pack, unpack
from starwright.llm.queries import TOKENIZER_NAME, packed_tokens
from starwright.llm.tokenizing import Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    tokenizer_file,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows

FRAGMENTS = [
    *"as1'.<|é日😀 \n\t\x00\x1c\x7f\x85\xa0 　",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


@cache
def both_encoders(name: str = TOKENIZER_NAME) -> tuple[Tokenizer, Encoder]:
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def reference_token_ids(text: str | None, name: str = TOKENIZER_NAME) -> list[int]:
    return both_encoders(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_are_packed_lsb_first_and_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 150, np.uint32)
    packed = pack(ids, bits)
    assert int.from_bytes(packed, "little") == sum(
        int(n) << bits * i for i, n in enumerate(ids)
    )
    assert unpack(packed, bits)[:150].tolist() == ids.tolist()


def test_reader_supports_range_reads_and_rejects_truncated_file():
    ids = np.random.default_rng(0).integers(0, 2**17, 2 * BLOCK_IDS + 5, np.uint32)
    file = io.BytesIO()
    writer = PackedWriter(file, bits=17)
    writer.add(pa.array([4, None]), ids[:9], np.array([3, 9]))
    writer.add(pa.array([-7]), ids[9:], np.array([len(ids) - 9]))
    writer.finish()
    reader = PackedReader(file)
    assert reader.doc_ids.to_pylist() == [4, None, -7]
    assert reader.document(1).tolist() == ids[3:9].tolist()
    for start, stop in [(0, 0), (BLOCK_IDS - 1, BLOCK_IDS + 1), (BLOCK_IDS, len(ids))]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="complete"):
        PackedReader(io.BytesIO(file.getvalue()[:-1]))


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_piecewise_encoding_matches_reference_tokenizer(name, texts):
    ids, end_offsets = both_encoders(name)[1].encode(pa.array(["skipped", *texts])[1:])
    actual = [part.tolist() for part in np.split(ids, end_offsets[:-1])]
    assert actual == [reference_token_ids(text, name) for text in texts]


def new_encoder() -> Encoder:
    return Encoder(Path(tokenizer_file()).read_text(encoding="utf-8"))


def test_cache_uses_under_sixty_bytes_per_piece():
    encoder, num_pieces = new_encoder(), 30_000
    texts = pa.array(["".join(f" {number}" for number in range(num_pieces))])
    encoder.encode(pa.array(["warm up"]))
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(texts)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        retained_bytes + pa.total_allocated_bytes() - arrow_bytes_before
        < 60 * num_pieces
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", 20)
    encoder = new_encoder()
    for text in [*map(prose, range(4)), None, "x" * 50, *EDGE_CASE_TEXTS] * 2:
        assert encoder.encode(pa.array([text], pa.string()))[
            0
        ].tolist() == reference_token_ids(text)


def test_documents_are_read_back_in_id_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, prose("long", 60_000), *map(prose, range(60))]
    records = [
        *enumerate(texts, start=-3),
        (99, "twice"),
        (99, "twice"),
        (None, "last"),
    ]
    expected, start = [], 0
    for doc_id, text in records:
        ids = np.array([*reference_token_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    corpus_dir = write_corpus(tmp_path, {"documents": records[::-1]})
    assert rows(packed_tokens(spark, corpus_dir)) == expected


@pytest.mark.usefixtures("as_if_large")
def test_multiple_files_form_one_sequence_and_orphan_files_are_ignored(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "_BYTES_AT_ONCE", 500)
    texts = list(map(prose, range(80)))
    path = str(tmp_path / "token files")
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "origin", "start"
    )
    index_df = token_files.write_token_files(
        docs, path, tokenizer_file(), 70_000, file_tokens=400
    )
    assert index_df.count() > 16
    with open(Path(path, index_df.first().file), "rb") as file:
        assert PackedReader(file).bits == 17
    Path(path, "part-00000000-000000-0.tokens").write_bytes(b"left by a lost task")

    sequence = []
    for doc_id, start, _, ids in rows(token_files.read_token_files(spark, path)):
        assert (start, ids) == (
            len(sequence),
            [*reference_token_ids(texts[doc_id]), 70_000],
        )
        sequence += ids
    assert sequence.count(70_000) == len(texts)
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs, path, tokenizer_file(), 2)
