"""Tests for MinHash signatures and near-duplicate clusters against exact Jaccard similarity."""

from itertools import combinations
from random import Random

import pytest

from starwright.llm import minhash
from starwright.llm.minhash import MinHash, near_duplicate_classes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    component_min_ids,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, rows, table


def shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def test_minhash_estimates_jaccard_similarity(spark):
    base, other = words(1, 3000), words(2, 3000)
    pairs = [
        (" ".join(base), " ".join(base[:split] + other[split:]))
        for split in range(0, 3001, 500)
    ]
    pairs += [(text, text) for text in EDGE_CASE_TEXTS] + [
        (None, ""),
        ("a b", "b a"),
        ("a", ""),
    ]
    hasher = MinHash()
    similarity = hasher.likeness(hasher.signature("a"), hasher.signature("b"))
    for a, b, estimate in rows(
        table(spark, "a string, b string", pairs).select("*", similarity)
    ):
        exact = jaccard(shingles(a), shingles(b))
        assert estimate == pytest.approx(exact, abs=0.15 if 0 < exact < 1 else 0)


def test_clusters_match_brute_force_across_comparison_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_TILE_CHARACTERS", 12_000)
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS, prose("long", 50_000), prose("long", 48_000)]
    for seed, num_copies in enumerate([60, 6, 6, 2]):
        for _ in range(num_copies):
            edited = words(seed, 100)
            for i in rng.sample(range(100), rng.randint(0, 4)):
                edited[i] = f"edit{rng.random()}"
            texts.append(" ".join(edited))
    chain = words("chain", 300)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        prose("exactly", 44),
        prose("exactly", 54),
        prose("almost", 44),
        prose("almost", 55),
    ]
    records = [*enumerate(texts), (4, "one"), (None, "ONE"), (None, "alone")]

    ids = [row[0] for row in records]
    sets = [shingles(row[1]) for row in records]
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] & sets[b] and jaccard(sets[a], sets[b]) >= 0.8
    ]
    clusters_df = near_duplicate_classes(
        with_conflicting_columns(documents(spark, records), "class_id")
    )
    expected = zip(ids, component_min_ids(ids, edges), strict=True)
    assert_same_rows(clusters_df.select("doc_id", "class_id"), expected)


def test_rejects_band_larger_than_signature():
    with pytest.raises(ValueError, match="band"):
        MinHash(permutations=4, band_rows=5)
