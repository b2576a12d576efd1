"""Tests for lookup, as-of and range joins, including brute-force comparisons and data skew."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lit,
    spark_partition_id,
    when,
)

from starwright.model.pricing import PriceList
from starwright.operators import lookups
from starwright.operators.lookups import (
    DEFAULT_BROADCAST_LIMIT,
    Lookup,
    get_broadcast_limit,
)
from starwright.operators.periods import (
    DateRange,
    PeriodLookup,
    build_validity_periods,
    with_overlap_count,
)
from starwright.operators.similarity import find_fuzzy_matches
from starwright.sources.tables import SCHEMAS
from tests.support import assert_same_rows, get_physical_plan, rows, setting, table

HORIZON = DateRange(date(2005, 1, 1), date(2005, 2, 15))


def random_date(rng: Random) -> date | None:
    """Return a random date in or near HORIZON, or occasionally an extreme date or None."""
    nearby_date = HORIZON.first + timedelta(rng.randrange(-20, 70))
    return rng.choice([nearby_date] * 12 + [date(1900, 1, 1), date.max, None])


def test_broadcast_limit_uses_session_config(spark):
    assert get_broadcast_limit(spark) == DEFAULT_BROADCAST_LIMIT
    for threshold, limit in {
        "-1": -1,
        "2048": 2048,
        "3k": 3072,
        "10MB": 10 * 2**20,
    }.items():
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
            assert get_broadcast_limit(spark) == limit


def test_lookup_materializes_and_collects_stats_in_one_job(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "measuring")
    try:
        lookup = Lookup(spark.range(1000), "id")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert lookup.row_count == lookup.table.count() == 1000
    assert len(sc.statusTracker().getJobIdsForGroup("measuring")) == 1


@pytest.mark.usefixtures("at_either_size")
@pytest.mark.parametrize(
    "statement, count",
    [
        ("SELECT id FROM range(0)", 0),
        ("SELECT id FROM range(50) WHERE false", 0),
        ("SELECT DISTINCT id % 7 AS id FROM range(50) WHERE id > 50", 0),
        ("SELECT DISTINCT id % 7 AS id FROM range(50)", 7),
        ("SELECT id FROM range(50) ORDER BY hash(id)", 50),
        ("SELECT id FROM range(50) LIMIT 9", 9),
    ],
)
def test_lookup_row_count_is_correct_across_query_plans(spark, statement, count):
    lookup = Lookup(spark.sql(statement), "id")
    assert (lookup.row_count, lookup.is_empty) == (count, count == 0)


def test_lookup_is_broadcast_only_when_size_is_within_threshold(spark):
    keys_df = spark.range(100)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10k"):
        narrow_lookup = Lookup(keys_df.withColumn("note", lit("x")), "id")
        wide_lookup = Lookup(keys_df.withColumn("note", lit("x" * 200)), "id")
        assert "BroadcastHashJoin" in get_physical_plan(
            narrow_lookup.join(spark.range(10_000))
        )
        assert "BroadcastHashJoin" not in get_physical_plan(
            wide_lookup.join(spark.range(10_000))
        )


@pytest.mark.usefixtures("as_if_large")
def test_uses_shuffled_hash_join_only_when_partition_fits_in_memory(spark, monkeypatch):
    keys_df = spark.range(100)
    assert "ShuffledHashJoin" in get_physical_plan(
        Lookup(keys_df, "id").join(spark.range(10_000))
    )
    monkeypatch.setattr(lookups, "_HASHED_BYTES", 100)
    assert "SortMergeJoin" in get_physical_plan(
        Lookup(keys_df, "id").join(spark.range(10_000))
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_rows_from_one_partition_are_distributed_across_tasks(spark):
    df = spark.range(100_000, numPartitions=1).withColumn(
        "key", expr("IF(id % 2 = 0, 0, id)")
    )
    joined_df = Lookup(spark.range(10).toDF("key"), "key").join(df, "left")
    assert (
        max(count for _, count in rows(joined_df.groupBy(spark_partition_id()).count()))
        < 30_000
    )


@pytest.mark.usefixtures("at_either_size")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_native_join(spark, how):
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END")
    fact_df = spark.range(20_000, numPartitions=8).withColumn("key", key)
    dim_df = table(
        spark,
        "key bigint, name string",
        [(7, "a"), (7, "b"), (8, "c"), (None, "d"), (99, "e")],
    )
    joined_df = Lookup(dim_df, "key").join(fact_df, how)
    assert_same_rows(
        joined_df, fact_df.join(dim_df, "key", how).select(*joined_df.columns)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_key", [7, None])
def test_duplicate_hot_key_rows_are_distributed_across_tasks(spark, hot_key):
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 1000)
    fact_df = spark.range(200_000, numPartitions=32).select(key.alias("key"))
    dim_df = spark.range(1000).selectExpr("id AS key", "id AS value")
    joined_df = Lookup(dim_df, "key").join(fact_df, "left")
    row_counts = [
        count for _, count in rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(row_counts) == 200_000
    assert max(row_counts) < 200_000 / 4


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_in_lookup_table_is_distributed_across_tasks(spark, how):
    dim_df = spark.range(100_000, numPartitions=12).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "id"
    )
    fact_df = table(spark, "key bigint", [(0,), (0,), (1,), (2,), (None,)])
    joined_df = Lookup(dim_df, "key").join(fact_df, how)
    assert_same_rows(joined_df, fact_df.join(dim_df, "key", how))
    assert (
        max(count for _, count in rows(joined_df.groupBy(spark_partition_id()).count()))
        < 40_000
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "semi", "anti"])
def test_join_condition_is_evaluated_across_all_salt_buckets(spark, how):
    dim_df = spark.range(9000, numPartitions=4).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "id"
    )
    records = [
        (0, 0),
        (0, 1),
        (0, 1),
        (0, 99),
        (0, None),
        (0, None),
        (1, 5),
        (2, 5),
        (None, 5),
    ]
    fact_df = table(spark, "key bigint, bound int", records)
    cond = col("id") < col("bound")
    renamed_df = dim_df.toDF("other", "id")
    expected = fact_df.join(renamed_df, (col("key") == col("other")) & cond, how).drop(
        "other"
    )
    assert lookups.find_hot_keys(dim_df, ["key"]) is not None
    assert_same_rows(Lookup(dim_df, "key").join(fact_df, how, cond), expected)


@pytest.mark.usefixtures("as_if_large")
def test_join_handles_hot_key_on_both_sides(spark):
    def make_skewed_df(id_column: str):
        return spark.range(6000, numPartitions=5).selectExpr(
            "IF(id % 3 = 0, 0, id) AS key", f"id AS {id_column}"
        )

    joined_df = Lookup(make_skewed_df("b"), "key").join(make_skewed_df("a"), "left")
    assert rows(joined_df.agg(F.count("*"), count_distinct("a", "b"))) == [
        (2000**2 + 4000,) * 2
    ]


@pytest.mark.usefixtures("as_if_large")
def test_left_join_preserves_null_keys_when_lookup_has_null_skew(spark):
    dim_df = spark.range(9000, numPartitions=4).selectExpr(
        "IF(id % 2 = 1, id, NULL) AS key", "id"
    )
    fact_df = table(spark, "key bigint", [(1,), (None,)])
    assert rows(Lookup(dim_df, "key").join(fact_df, "left")) == [(1, 1), (None, None)]


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_matches_across_integer_widths(spark):
    fact_df = spark.range(9000, numPartitions=4).selectExpr("int(id % 2) AS key")
    assert Lookup(spark.range(2).toDF("key"), "key").join(fact_df).count() == 9000


@pytest.mark.usefixtures("as_if_large")
def test_join_handles_hot_struct_key_with_null_and_binary_fields(spark):
    key = (
        "struct(nullif(id % 2, 0) AS number, binary('é') AS bytes, true AS flag) AS key"
    )
    lookup = Lookup(spark.range(2).selectExpr(key), "key")
    assert (
        lookup.join(spark.range(9000, numPartitions=4).selectExpr(key)).count() == 9000
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_recovers_from_lost_shuffle_output(spark):
    df = spark.range(50_000, numPartitions=8).withColumn(
        "key", expr("IF(id % 2 = 0, 0, id)")
    )
    lookup = Lookup(spark.range(50_000).selectExpr("id AS key", "-id AS value"), "key")
    sc = spark.sparkContext._jsc.sc()
    first_shuffle_id = sc.newShuffleId()
    joined_df = lookup.join(df.repartition(8, "id"))
    before = sorted(joined_df.collect())

    # Simulate executor loss by unregistering map output, as Spark does.
    tracker = sc.env().mapOutputTracker()
    block_manager = sc.env().blockManager()
    shuffle_ids = list(
        filter(tracker.containsShuffle, range(first_shuffle_id, sc.newShuffleId()))
    )
    for shuffle_id in shuffle_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, block_manager.blockManagerId())
    assert shuffle_ids and sorted(joined_df.collect()) == before


@pytest.mark.usefixtures("at_either_size")
def test_as_of_join_matches_all_records_on_latest_effective_date(spark):
    rng = Random(1)
    history = [
        (rng.choice(["a", "b", "c", None]), random_date(rng), rng.choice([1, 2, None]))
        for _ in range(90)
    ]
    events = [(rng.choice(["a", "b", "z", None]), random_date(rng)) for _ in range(300)]
    expected = []
    for key, day in events:
        candidates = [
            entry[1:]
            for entry in history
            if key and day and entry[0] == key and entry[1] and entry[1] <= day
        ]
        latest_start = max((start for start, _ in candidates), default=None)
        expected += [
            (key, day, value) for start, value in candidates if start == latest_start
        ]

    periods_df = build_validity_periods(
        table(spark, "key string, valid_from date, value int", history), ["key"]
    )
    joined_df = PeriodLookup(periods_df, ["key"], HORIZON, 8).join(
        table(spark, "key string, day date", events), "day"
    )
    assert_same_rows(joined_df.select("key", "day", "value"), expected)


@pytest.mark.usefixtures("at_either_size")
def test_range_join_matches_each_containing_period_once(spark):
    rng = Random(2)
    periods = [
        (random_date(rng), random_date(rng), rng.choice([0, 5, None]))
        for _ in range(60)
    ]
    events = [(random_date(rng), rng.choice([4, 5, None])) for _ in range(200)]
    expected = [
        (day, amount, start, end, minimum)
        for day, amount in events
        for start, end, minimum in periods
        if None not in (day, amount, start, end, minimum)
        and start <= day <= end
        and amount >= minimum
    ]
    lookup = PeriodLookup(
        table(spark, "valid_from date, valid_to date, least int", periods),
        [],
        HORIZON,
        4,
    )
    joined_df = lookup.join(
        table(spark, "day date, amount int", events),
        "day",
        condition=expr("amount >= least"),
    )
    assert_same_rows(joined_df, expected)
    assert "NestedLoopJoin" not in get_physical_plan(joined_df)


@pytest.mark.usefixtures("as_if_large")
def test_overlap_count_uses_inclusive_bounds(spark):
    rng = Random(3)
    bounds = [(random_date(rng), random_date(rng)) for _ in range(80)]
    periods = [tuple(sorted(pair)) for pair in bounds if all(pair)] + [
        (HORIZON.first, HORIZON.first)
    ] * 2
    records = [(index, *period) for index, period in enumerate(periods)]
    expected = [
        (n, a, b, sum(c <= b and a <= d for c, d in periods) - 1) for n, a, b in records
    ]
    input_df = table(spark, "number int, valid_from date, valid_to date", records)
    assert_same_rows(with_overlap_count(input_df, "others"), expected)


def test_date_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        DateRange(HORIZON.last, HORIZON.first)


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        current = [row]
        for column, b in enumerate(right):
            current.append(
                min(
                    previous[column] + (a != b),
                    previous[column + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_fuzzy_matching_finds_all_pairs_within_edit_distance(spark, max_edits):
    rng = Random(max_edits)

    def generate_words() -> set[tuple[int, str]]:
        return {
            (rng.randrange(2), "".join(rng.choices("añ😀\t", k=rng.randrange(9))))
            for _ in range(200)
        }

    input_words = generate_words()
    reference_words = generate_words()
    pairs = [
        (group, a, b, edit_distance(a, b))
        for group, a in input_words
        for reference_group, b in reference_words
        if group == reference_group
    ]
    matches_df = find_fuzzy_matches(
        table(spark, "state int, city string", input_words),
        "city",
        table(spark, "state int, known string", reference_words),
        "known",
        ["state"],
        max_edits,
    )
    assert_same_rows(matches_df, [pair for pair in pairs if pair[3] <= max_edits])


@pytest.mark.parametrize("first_year", [2002, 2022])
def test_long_price_history_is_binned_regardless_of_start_year(spark, first_year):
    days = [date(first_year, 1, 1) + timedelta(offset) for offset in range(2900)]
    days += [date(1900, 1, 1), date(2999, 1, 1)]
    history = [("P", day.isoformat(), str(index)) for index, day in enumerate(days)]
    prices = PriceList(table(spark, SCHEMAS["raw_prices"], history))
    sales = [("P", day, index) for index, day in enumerate(days)]
    priced_df = prices.price(
        table(spark, "product_id string, sale_date date, units int", sales)
    )
    assert rows(priced_df.select("units", "unit_price")) == [
        (n, n) for n in range(len(days))
    ]
    bin_counts = dict(rows(prices._periods._lookup.table.groupBy("_cell").count()))
    assert len(bin_counts) < 30 and max(bin_counts.values()) < 150
