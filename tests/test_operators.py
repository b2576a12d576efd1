"""Tests that compare keys, ranks, cubes, components and itemsets with brute-force results."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, greatest, grouping_id, lit

from starwright.operators.clustering import cluster_shares
from starwright.operators.components import connected_components
from starwright.operators.heavy_values import find_heavy_hitters
from starwright.operators.keys import get_max_key, with_ordered_key
from starwright.operators.ranking import top_k, rank_distinct_values, with_running_sum
from starwright.operators.subtotals import cube_with_distinct
from tests.support import assert_same_rows, get_physical_plan, rows, setting, table


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("partitions", [1, 7])
def test_ordered_keys_do_not_depend_on_partitions_or_files(spark, partitions):
    rng = Random(1)
    values = [rng.choice([None, "", "a", "B", "～", "😀", str(n)]) for n in range(300)]
    sorted_values = sorted(values, key=lambda value: (value is not None, value))
    input_df = table(spark, "value string", zip(values)).repartition(partitions)
    with setting(spark, "spark.sql.files.maxRecordsPerFile", "20"):
        keyed_df = with_ordered_key(input_df, "key", ["value"], after=10)
    assert rows(keyed_df) == list(enumerate(sorted_values, 11))
    assert get_max_key(keyed_df, "key") == 310
    assert get_max_key(keyed_df.limit(0), "key") == 0


def test_key_assignment_distributes_duplicate_rows_across_files(spark):
    skewed_df = spark.range(80_000, numPartitions=16).select(
        greatest("id", lit(60_000)).alias("value")
    )
    keyed_df = with_ordered_key(skewed_df, "key", ["value"], tasks=8)
    assert (
        max(spark.read.parquet(path).count() for path in keyed_df.inputFiles())
        < 80_000 / 4
    )
    assert rows(keyed_df.agg(count_distinct("key"), F.min("key"), F.max("key"))) == [
        (80_000, 1, 80_000),
    ]


@pytest.mark.usefixtures("at_either_size")
def test_running_sums_continue_across_blocks(spark):
    rng = Random(2)
    groups = {
        name: [rng.randrange(-9, 99) for _ in range(size)]
        for name, size in {"a": 3, "hot": 500, "z": 1}.items()
    }
    expected = [
        (name, step, value, running_sum, step + 1, sum(values))
        for name, values in groups.items()
        for step, (value, running_sum) in enumerate(
            zip(values, accumulate(values), strict=True)
        )
    ]
    input_df = table(
        spark, "name string, step int, value int", [row[:3] for row in expected]
    )
    actual_df = with_running_sum(input_df, "value", ["step"], by=["name"])
    assert_same_rows(
        actual_df.select(*input_df.columns, "running_sum", "position", "group_sum"),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_tied_values_share_a_rank(spark):
    values = [5] * 300 + list(range(100))
    expected = [
        (value, sum(other > value for other in values), 400) for value in set(values)
    ]
    assert_same_rows(
        rank_distinct_values(
            table(spark, "value int", zip(values)), "value", descending=True
        ),
        expected,
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = top_k(
        spark.range(1000).withColumn("side", col("id") % 2),
        ["side"],
        [desc("id")],
        2,
        "rank",
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert rows(top_df) == [(996, 0, 2), (997, 1, 2), (998, 0, 1), (999, 1, 1)]


def test_cube_counts_distinct_entities_per_subtotal(spark):
    rng = Random(3)
    records = [
        (
            entity,
            rng.choice("xyz"),
            entity % 3 if rng.random() < 0.9 else None,
            entity % 2,
            rng.randrange(9),
        )
        for entity in rng.choices(range(80), k=400)
    ]
    input_df = table(spark, "entity int, a string, b int, c int, amount int", records)
    expected = input_df.cube("a", "b", "c").agg(
        grouping_id().alias("rolled_up"),
        F.sum("amount").alias("amount"),
        count_distinct("entity").alias("entities"),
    )
    cube_df = cube_with_distinct(input_df, ["a", "b", "c"], ["amount"], "entity")
    assert_same_rows(cube_df, expected.select(*cube_df.columns))


@pytest.mark.usefixtures("at_either_size")
def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = [(n, n + 1) for n in range(100)]
    star = [(1000, n) for n in range(1001, 1400)]
    corner_cases = [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (-9, -9), (-8, None)]
    nodes_by_component = defaultdict(set)
    edges_df = table(spark, "a int, b int", chain + star + corner_cases)
    for node, component in rows(connected_components(edges_df)):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-1, -2, -3},
        set(range(101)),
        set(range(1000, 1400)),
    ]


@pytest.fixture
def baskets() -> list[set[str]]:
    """Return random baskets of varying size, some containing the same five-item bundle."""
    rng = Random(4)
    items = [f"item{n:02}" for n in range(40)]
    sizes = [*rng.choices(range(1, 5), k=120), *rng.choices(range(5, 14), k=12), 40]
    bundles = [set(items[:5]) if rng.random() < 0.05 else set() for _ in sizes]
    return [
        set(rng.sample(items, size)) | bundle
        for size, bundle in zip(sizes, bundles, strict=True)
    ]


def count_itemsets(baskets: list[set[str]], size: int) -> Counter:
    return Counter(
        itemset for basket in baskets for itemset in combinations(sorted(basket), size)
    )


def test_finds_heavy_hitters_regardless_of_distribution(spark):
    value_expr = """CASE WHEN id % 97 = 0 THEN 'even' WHEN id < 2100 OR id % 700 = 1 THEN 'bunched'
                    WHEN id % 211 = 0 THEN 'light' WHEN id % 2 = 0 THEN string(id) END AS value"""
    input_df = spark.range(200_000, numPartitions=5).selectExpr(value_expr)
    exact = dict(rows(input_df.groupBy("value").count()))
    actual = rows(find_heavy_hitters(input_df, min_share=0.01))
    assert [row[1] for row in actual] == ["bunched", "even"]
    for _, key, estimate, total in actual:
        assert total == 200_000
        assert estimate == exact[key]


def test_clustering_raises_when_not_converged(spark):
    shares_df = table(
        spark, "a double, b double", [(1.0, 0.0), (0.55, 0.45), (0.45, 0.55)]
    )
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_shares(shares_df, ["a", "b"], max_iterations=2)
    clustered_df = shares_df.select("a", cluster_shares(shares_df, ["a", "b"]))
    assert rows(clustered_df) == [(0.45, 1), (0.55, 1), (1, 0)]
