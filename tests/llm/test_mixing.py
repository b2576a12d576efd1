"""Tests for source mixing against reference water-filling and highest-quotient apportionment."""

from collections import Counter
from random import Random

import pytest

from starwright.llm.mixing import mix_sources
from starwright.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows, table

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weight for name, weight in uncapped.items()}
        capped |= newly_capped


def test_source_word_counts_approximate_capped_targets(spark, tmp_path):
    rng = Random(1)
    sources = rng.choices(["Z", "a", "b", "é", None], [1, 12, 3, 2, 3], k=300)
    texts = [*EDGE_CASE_TEXTS, prose("long", 30_000)] + [
        prose(n, n % 170) for n in range(291)
    ]
    records = [
        (doc_id, texts[doc_id], None, source) for doc_id, source in enumerate(sources)
    ]
    records += [records[20], records[20], (None, prose(5), None, "a")]
    sizes = Counter()
    for _, text, _, source in records:
        sizes[source] += len((text or "").encode().split())
    targets = reference_targets(
        sizes, {"Z": 5, "a": 2, "b": 1, "é": 5, None: 2}, 1.5 * sizes.total()
    )
    assert targets["Z"] == 2 * sizes["Z"]

    actual = rows(source_mix(spark, write_corpus(tmp_path, {"documents": records})))
    sampled_words = Counter()
    assert Counter(row[0] for row in actual) == Counter(row[0] for row in records)
    for _, size, source_size, target, word_count, source in actual:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert 0 <= word_count <= 2 * size
        sampled_words[source] += word_count
    assert sampled_words == pytest.approx(targets, abs=1.5 * 128)
    assert (
        rows(source_mix(spark, write_corpus(tmp_path, {"documents": records[::-1]})))
        == actual
    )


def test_shard_quotas_and_texts_match_highest_quotient_apportionment(spark):
    weights = {"a": 7.0, "b": 3.0, "c": 3.0}
    records = [
        (doc_id, " ".join(f"{source}.{doc_id}.{i}" for i in range(25)), source)
        for source in ("a", "b", "c", "unweighted")
        for doc_id in range(16)
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, records), "size", "shard"
    )
    weights_df = table(
        spark, WEIGHTS_SCHEMA, [*weights.items(), ("absent", 9.0), ("unweighted", None)]
    )
    mix = mix_sources(
        docs_df, weights_df, budget_share=1300 / 1600, block_words=10, shard_blocks=9
    )

    block_counts, quotas = Counter(), Counter()
    for block in range(130):
        next_source = max(
            weights, key=lambda source: weights[source] / (2 * block_counts[source] + 1)
        )
        block_counts[next_source] += 1
        quotas[block // 9, next_source] += 1
    assert {row[:2]: row[2] for row in rows(mix.quotas())} == quotas

    mixed_df = mix.documents()
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    word_counts = Counter(
        word for (text,) in rows(mixed_df.select("text")) for word in text.split()
    )
    assert Counter((word[0], count) for word, count in word_counts.items()) == {
        ("a", 2): 300,
        ("a", 1): 100,
        ("b", 1): 300,
        ("c", 1): 300,
    }


def test_each_duplicate_row_is_sampled_up_to_epoch_limit(spark):
    docs_df = table(spark, DOCS_SCHEMA, [(1, " a b c ", None)] * 3 + [(2, None, None)])
    mix = mix_sources(
        docs_df,
        table(spark, WEIGHTS_SCHEMA, [(None, 1.0)]),
        budget_share=5,
        block_words=2,
    )
    assert rows(mix.documents().select("doc_id", "text")) == [(1, " a b c ")] * 6
