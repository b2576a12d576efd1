"""Optimizations that keep shuffle and storage volume proportional to input size."""

import re
from datetime import date, timedelta

import pytest

from starwright.model.pricing import PriceList
from starwright.model.warehouse import Warehouse
from starwright.operators import lookups
from starwright.operators.constraints import measure_constraints
from starwright.plans.load_order import SALES_TABLES, load_tables
from starwright.plans.steps import assemble_sales, load_best_discounts
from starwright.previews.lines import lines_with_gross
from starwright.sources.tables import SCHEMAS, Inputs
from starwright.storage.spec import Field, TableSpec
from starwright.storage.store import Store
from tests.support import get_physical_plan, rows, setting, table
from tests.test_plans import executed_nodes, count_sales_scans

LINES_SCHEMA = "product_id string, sale_date date, units int"
BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


def quarterly_prices(spark):
    """Return 12 quarterly prices, from 0 to 11, for each of 100 products."""
    days = [str(date(2006, 1, 1) + timedelta(91 * quarter)) for quarter in range(12)]
    history = [
        (f"P{n}", day, str(price)) for n in range(100) for price, day in enumerate(days)
    ]
    return table(spark, SCHEMAS["raw_prices"], history)


def test_pricing_avoids_shuffle_at_broadcast_threshold_of_30_bytes_per_price(spark):
    with setting(spark, BROADCAST_THRESHOLD_SETTING, str(30 * 1200)):
        lines = table(spark, LINES_SCHEMA, [("P7", date(2006, 7, 2), 3)])
        priced = PriceList(quarterly_prices(spark)).price(lines)
        assert "Exchange hashpartitioning" not in get_physical_plan(priced)
        assert rows(priced.select("unit_price", "line_amount")) == [(2, 6)]


@pytest.mark.usefixtures("at_either_size")
def test_pricing_matches_all_prices_with_the_same_effective_date(spark):
    same_day_prices = [*map(str, range(80)), "5", None, None]
    history = [("P", "2006-01-01", "100"), ("P", "2006-03-01", "200")]
    history += [("P", "2006-02-01", price) for price in same_day_prices]
    days = [
        date(2005, 12, 31),
        date(2006, 1, 31),
        date(2006, 2, 28),
        date(2006, 3, 1),
        None,
    ]
    lines = table(
        spark, LINES_SCHEMA, [("P", day, index) for index, day in enumerate(days)]
    )
    priced = PriceList(table(spark, SCHEMAS["raw_prices"], history)).price(lines)
    expected = [
        (1, 100),
        *((2, price and int(price)) for price in same_day_prices),
        (3, 200),
    ]
    assert rows(priced.select("units", "unit_price")) == rows(expected)


def test_finds_unpriced_lines_without_shuffle_when_prices_exceed_broadcast_threshold(
    spark,
):
    cases = [
        ("p1 ", "2006-01-01"),
        ("P1", "2005-12-31"),
        ("P1", "soon"),
        ("Q", "2007-01-01"),
    ]
    sales = [
        (str(n), day, "C", "E", product, "1", "East")
        for n, (product, day) in enumerate(cases)
    ]
    with setting(spark, BROADCAST_THRESHOLD_SETTING, "5k"):
        prices = PriceList(quarterly_prices(spark))
        unpriced = prices.unpriced(table(spark, SCHEMAS["raw_sales"], sales))
        assert "Exchange hashpartitioning" not in get_physical_plan(unpriced)
        reasons = dict(rows(unpriced.select("invoice_id", "reason")))
    assert reasons == {
        "1": "no price in force",
        "2": "unreadable day",
        "3": "no price in force",
    }


def count_price_scans(nodes: list[str]) -> int:
    return sum(
        node.startswith("FileScan") and "effective_time#" in node for node in nodes
    )


def test_growing_lookup_is_broadcast_only_within_hash_table_size_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "_HASHED_BYTES", 1000)
    assert lookups.GrowingLookup(spark.range(10), "id").is_broadcast
    assert not lookups.GrowingLookup(spark.range(100), "id").is_broadcast


def test_compression_defaults_to_zstd_unless_set_in_session(spark):
    store = Store(spark)
    store.replace("usual", spark.range(5, numPartitions=1))
    with setting(spark, "spark.sql.parquet.compression.codec", "snappy"):
        store.replace("chosen", spark.range(5, numPartitions=1))
    assert store.read("usual").inputFiles()[0].endswith(".zstd.parquet")
    assert store.read("chosen").inputFiles()[0].endswith(".snappy.parquet")


@pytest.mark.usefixtures("as_if_large")
def test_lines_with_gross_prices_sales_once(spark, small_dir):
    nodes = executed_nodes(spark, lines_with_gross, small_dir)
    assert count_sales_scans([node for node in nodes if "sale_time#" in node]) == 1


@pytest.fixture(scope="module")
def loaded(spark, small_dir) -> Warehouse:
    return load_tables(Inputs(spark, small_dir), Warehouse(spark), *SALES_TABLES[:-1])


def test_best_discounts_load_shuffles_invoices_once(spark, small_dir, loaded):
    def reload_discounts(spark, source: str):
        load_best_discounts(Inputs(spark, source), loaded)
        return loaded.read("best_discounts")

    nodes = executed_nodes(spark, reload_discounts, small_dir)
    assert (
        sum(node.startswith("Exchange hashpartitioning(invoice_id") for node in nodes)
        == 1
    )
    assert not any(re.match(r"\w+Join \[invoice_id", node) for node in nodes)


PARENT = TableSpec("parent", (Field("id", "bigint"),))
CHILD = TableSpec(
    "child", (Field("id", "bigint"), Field("link", "bigint", parent="parent"))
)


def shuffled_bytes(spark) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_valid_foreign_keys_are_not_shuffled(spark):
    children = spark.range(400_000, numPartitions=16).selectExpr(
        "id", "id % 25000 + 1 AS link"
    )
    bytes_before = shuffled_bytes(spark)
    checks = measure_constraints({CHILD: children}, {PARENT: spark.range(1, 25_001)})
    assert rows(checks.select("distinct_keys", "orphan_rows")) == [(400_000, 0)]
    assert shuffled_bytes(spark) - bytes_before < 1_000_000


@pytest.mark.parametrize("keys, orphans", [([-1, 1, 2, 3], 2), ([1, 1, 3], 4), ([], 6)])
def test_detects_orphans_outside_parent_key_range_and_in_gaps(spark, keys, orphans):
    children = table(
        spark, "id bigint, link bigint", enumerate([-1, 0, 1, 2, 3, 4, None])
    )
    parents = table(spark, "id bigint", [(key,) for key in keys])
    checks = measure_constraints({CHILD: children}, {PARENT: parents})
    assert rows(checks.select("row_count", "orphan_rows")) == [(7, orphans)]


def test_invoice_join_precedes_dimension_joins(loaded):
    plan = assemble_sales(loaded)._jdf.queryExecution().optimizedPlan().toString()
    join_keys = re.findall(r"Join \w+, \((\w+)#", plan)
    assert join_keys == ["customer_id", "employee_id", "product_id", "invoice_id"]


def test_best_discounts_load_shuffles_only_eligible_invoices(spark, business_with):
    sales = [(f"I{n}", "2007-03-01", "C", "E", "P", "1", "") for n in range(20_000)]
    for invoice_id in ("BIG", None):
        sales += [
            (invoice_id, day, "C", "E", "P", "60", "")
            for day in ("2007-01-01", "2007-03-01")
        ]
    source = business_with(
        raw_sales=sales,
        raw_prices=[("P", "2006-01-01", "1")],
        raw_discounts=[("2007-02-01", "2007-04-01", "100", "5")],
    )
    inputs = Inputs(spark, source)
    warehouse = load_tables(inputs, Warehouse(spark), "priced_lines", "invoice_totals")
    bytes_before = shuffled_bytes(spark)
    load_best_discounts(inputs, warehouse)
    assert shuffled_bytes(spark) - bytes_before < 20_000
    assert rows(warehouse.read("best_discounts")) == [("BIG", 5)]


def test_best_discounts_load_supports_totals_stored_without_dates(
    spark, small_dir, loaded
):
    warehouse = Warehouse(spark)
    warehouse.replace_all(
        {name: loaded.read(name) for name in ("priced_lines", "invoice_totals")}
    )
    load_best_discounts(Inputs(spark, small_dir), warehouse)
    assert (
        rows(warehouse.read("best_discounts"))
        == rows(loaded.read("best_discounts"))
        != []
    )
