"""Tests for the helpers shared by the corpus operators."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from starwright.llm.hash_filter import HashFilter, might_contain
from starwright.llm.linking import (
    linked_classes,
    find_component_roots,
    assign_comparison_blocks,
)
from starwright.llm.tasks import slice_by_bytes
from starwright.llm.text import encode_characters, spelling
from tests.llm.support import component_min_ids
from tests.support import rows, table


def test_slices_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array(["a" * 10, None, "b" * 500, "c" * 30, "d" * 30])
    assert [(part.start, part.stop) for part in slice_by_bytes(texts, 100)] == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]


@settings(deadline=None)
@given(st.lists(st.text("abAB é\n 😀", max_size=12), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = encode_characters(texts, spelling("visible")).words()
    assert np.diff(tokenized.bounds).tolist() == [len(text.split()) for text in texts]
    expected_words = [word for text in texts for word in text.lower().split()]
    pairs = set(zip(expected_words, tokenized.hashes.tolist(), strict=True))
    assert len(pairs) == len(set(expected_words)) == len(set(tokenized.hashes.tolist()))


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40))
def test_component_roots_match_brute_force(edges):
    nodes, roots = find_component_roots(*np.array(edges, int).reshape(-1, 2).T)
    expected = component_min_ids(range(31), edges)
    assert roots.tolist() == [expected[node] for node in nodes]


@pytest.mark.parametrize("task_links", [0, 1000])
def test_single_task_and_distributed_components_match(spark, task_links):
    edges_df = table(spark, "a long, b long", [(2, 1), (2, 3), (4, 3), (8, 9), (9, 8)])
    components = {}
    for node, root in rows(linked_classes(edges_df, task_links)):
        components.setdefault(root, []).append(node)
    assert sorted(components.values()) == [[1, 2, 3, 4], [8, 9]]


def test_comparison_blocks_cover_all_unresolved_pairs(spark):
    rng = Random(1)
    members = [(node % 3 // 2, node, 1, rng.random() < 0.9) for node in range(600)]
    schema = "group long, node long, weight int, settled boolean"
    blocks = {}
    for block_id, node in rows(
        assign_comparison_blocks(table(spark, schema, members), tile_weight=15)
    ):
        blocks.setdefault(block_id, []).append(node)
    candidate_pairs = {
        pair for nodes in blocks.values() for pair in combinations(nodes, 2)
    }
    for (group_a, a, _, settled_a), (group_b, b, _, settled_b) in combinations(
        members, 2
    ):
        assert (
            (a, b) in candidate_pairs or group_a != group_b or (settled_a and settled_b)
        )
    assert max(map(len, blocks.values())) < 60


def test_hash_filter_contains_inserted_hashes_in_spark_and_numpy(spark):
    hashes_df = spark.range(4000).select("id", xxhash64("id").alias("hash"))
    hash_filter = HashFilter(hashes_df.filter("id < 1000").select("hash"), cell_bits=9)
    matched_ids = {
        row_id for row_id, _ in rows(hash_filter.screen(hashes_df, col("hash")))
    }
    assert set(range(1000)) <= matched_ids and len(matched_ids) < 1100
    values = np.array([value for _, value in rows(hashes_df)]).view(np.uint64)
    assert (
        set(np.flatnonzero(might_contain(hash_filter.to_numpy(), values)))
        == matched_ids
    )
