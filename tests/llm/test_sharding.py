"""Tests for weighted hash tree sharding: row distribution, rebalancing and slot assignment."""

from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql.functions import col

from starwright.llm.queries import document_shards
from starwright.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, get_physical_plan, rows

TREE = ShardTree.regular(regions=3, racks_each=2, shards_each=2)
NUM_KEYS = 30_000


def count_shard_moves(
    spark, before: ShardTree, after: ShardTree
) -> dict[tuple[int, int], int]:
    shard_cols = before.shard_of(col("id")).alias("a"), after.shard_of(col("id")).alias(
        "b"
    )
    return {
        (a, b): count
        for a, b, count in rows(spark.range(NUM_KEYS).groupBy(*shard_cols).count())
    }


def test_distribution_follows_weights_and_rows_move_only_towards_upweighted_shard(
    spark,
):
    reweighted_tree = ShardTree([TREE.shards[0]._replace(weight=4), *TREE.shards[1:]])
    rows_per_shard = Counter()
    for (old, new), count in count_shard_moves(spark, TREE, reweighted_tree).items():
        rows_per_shard[new] += count
        enters_region = new < 4 <= old
        enters_rack = new < 2 <= old
        assert old == new or enters_region or enters_rack or new == 0
    expected = {
        shard.number: NUM_KEYS * shard.weight / 15 for shard in reweighted_tree.shards
    }
    assert rows_per_shard == pytest.approx(expected, rel=0.1)


def test_draining_region_moves_only_its_rows(spark):
    shards = [
        shard._replace(weight=int(shard.number >= 4)) for shard in reversed(TREE.shards)
    ]
    for old, new in count_shard_moves(spark, TREE, ShardTree(shards)):
        assert new >= 4 and (old == new or old < 4)


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    move_counts = count_shard_moves(spark, TREE.grown(), TREE.grown().grown())
    assert {new for old, new in move_counts if old != new} == {13}
    new_shard_size = sum(count for (_, new), count in move_counts.items() if new == 13)
    assert new_shard_size == pytest.approx(NUM_KEYS / 14, rel=0.1)


def test_assigns_contiguous_slots_without_python_udfs(spark, tmp_path):
    records = [
        *enumerate(EDGE_CASE_TEXTS * 40),
        *[(7, "again")] * 200,
        (None, "a"),
        (None, "b"),
    ]
    actual = document_shards(spark, write_corpus(tmp_path, {"documents": records}))
    assert "Python" not in get_physical_plan(actual)
    contents = [(key, (text or "").encode()) for key, text in records]
    expected = [
        (key, len(content) + 16, crc32(content), "key") for key, content in contents
    ]
    actual = rows(actual)
    assert_same_rows([row[:4] for row in actual], expected)
    assert len({(row[0], row[4]) for row in actual}) == len(dict(records))
    for shard, count in Counter(row[4] for row in actual).items():
        assert sorted(row[5] for row in actual if row[4] == shard) == list(range(count))
    assert all(0 <= row[4] < 40 and row[6] in (row[4], 40) for row in actual)


def test_written_shards_match_assignment_and_preserve_other_columns(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), "position", "shard"
    )
    write_shards(docs, TREE, str(tmp_path / "shards"))
    assigned_df = assign_shards(docs, TREE)
    assert assigned_df.columns == [*docs.columns, "slot"]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")), assigned_df.drop("slot")
    )


@pytest.mark.parametrize(
    "shards", [[], [Shard("r", "a", 0, -1)], [Shard("r", "a", 0), Shard("r", "b", 0)]]
)
def test_rejects_invalid_tree(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
