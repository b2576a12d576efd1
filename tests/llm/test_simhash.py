"""Tests that compare SimHash groups with a brute-force reference implementation."""

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from starwright.llm import simhash
from starwright.llm.queries import simhash_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    component_min_ids,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, rows, table


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def pairs_within_hamming_distance(
    fingerprints: list[int], max_bits: int
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_bits
    ]


def test_groups_match_brute_force(spark, tmp_path):
    near_duplicates = [
        f"{prose(seed, 900)} {prose(-copy, 9)}"
        for seed in range(3)
        for copy in range(8)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        near_duplicates[0].upper(),
        prose("long", 60_000),
        "a b c d",
        "a b c d",
    ]
    records = [
        *enumerate(texts),
        (8, texts[8]),
        (None, "one"),
        (None, "alone"),
        (9, "same id"),
    ]
    ids = [row[0] for row in records]
    fingerprints = [reference_fingerprint(row[1]) for row in records]
    components = component_min_ids(ids, pairs_within_hamming_distance(fingerprints, 2))
    assert len(set(components)) < len(set(fingerprints)) - 3
    groups_df = simhash_groups(spark, write_corpus(tmp_path, {"documents": records}))
    assert_same_rows(
        groups_df,
        zip(ids, (f"{fp:016x}" for fp in fingerprints), components, strict=True),
    )


@pytest.mark.parametrize("max_bits", [2, 5])
def test_oversized_buckets_preserve_connected_components(spark, monkeypatch, max_bits):
    monkeypatch.setattr(simhash, "_TILE_MEMBERS", 40)
    rng = Random(max_bits)
    dense_values = {rng.getrandbits(14 + 2 * max_bits) for _ in range(120)}
    clustered_values = {
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bits + 1)))
        for centre in [rng.getrandbits(64) for _ in range(40)]
        for _ in range(5)
    }
    fingerprints = sorted(value - 2**63 for value in dense_values | clustered_values)
    links = rows(
        simhash.find_hamming_links(
            table(spark, "node long", zip(fingerprints)), max_bits
        )
    )
    actual_pairs = [(fingerprints.index(a), fingerprints.index(b)) for a, b in links]
    assert component_min_ids(fingerprints, actual_pairs) == component_min_ids(
        fingerprints, pairs_within_hamming_distance(fingerprints, max_bits)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    records = [
        (5, "a b"),
        (5, "a b"),
        (7, "A  b"),
        (None, "a b"),
        (7, "other"),
        (2, None),
        (3, ""),
    ]
    deduped_df = simhash.drop_near_duplicates(
        with_conflicting_columns(documents(spark, records), "first")
    )
    extra_values = ("key", "row", "node", "first")
    assert rows(deduped_df) == [
        (2, None, *extra_values),
        (5, "a b", *extra_values),
        (7, "other", *extra_values),
    ]
