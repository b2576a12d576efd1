"""Tests that rows with hot keys avoid the shuffle when a table is too large to broadcast in full."""

import re
from collections.abc import Iterator
from datetime import date

import pytest
from pyspark.sql.functions import expr, input_file_name, spark_partition_id

from starwright.jobs import find_jobs
from starwright.model.pricing import priced_sales
from starwright.model.warehouse import Warehouse
from starwright.operators.lookups import Lookup, PartialBroadcastLookup
from starwright.plans.publishing import publish_staging_views
from starwright.plans.steps import assemble_sales
from starwright.plans.tables import invoice_totals
from starwright.sources.tables import Inputs
from tests.samples import SMALL_BUSINESS
from tests.support import (
    assert_same_rows,
    make_customer_file,
    delivery,
    get_physical_plan,
    query,
    rows,
    setting,
    write_inputs,
)
from tests.test_plans import executed_nodes
from tests.test_volume import BROADCAST_THRESHOLD_SETTING, shuffled_bytes

PRICE_JOIN_PATTERN = r"product_id#\d+, _cell.*Inner"
BOTH_JOIN_STRATEGIES = {"BroadcastHash", "ShuffledHash"}


@pytest.fixture(autouse=True)
def small_broadcasts(spark) -> Iterator[None]:
    with setting(spark, BROADCAST_THRESHOLD_SETTING, "4k"):
        yield


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write synthetic inputs with skewed sales and too many prices and customers to broadcast."""
    sales = []
    for line in range(4000):
        invoice = line // 4
        customer = f"C{invoice % 199 if invoice % 4 == 0 else 1}"
        product = f"P{line % 61}" if line % 5 == 0 else ("P1", "P2", "p2 ")[line % 3]
        sale_date = f"2007-{1 + invoice % 12}-5"
        sales.append((f"I{invoice}", sale_date, customer, "E1", product, "9", ""))
    sales.append(("LATE", "2007-03-01", "new", "E1", "P1", "2", ""))
    sales.append(("SMUDGED", "2007-03-01", "C1", "E1", "P1", "x", ""))
    late_customer = {
        "customer_id": "NEW",
        "full_name": "Late Buyer",
        "city": "Austin",
        "state": "TX",
    }
    tables = {
        "raw_sales": sales,
        "raw_prices": [
            (f"P{n}", f"2007-{month}-1", f"{n}.{month}25")
            for n in range(60)
            for month in (1, 4, 7)
        ],
        "raw_products": [(f"P{n}", "Cola", "1 Liter") for n in range(59)],
        "raw_retail": [
            (f"C{n}", "Bo Li", None, "Austin", "TX", None) for n in [*range(190), 1, 8]
        ],
        "inbound_files": [
            delivery("late", "retail", make_customer_file(late_customer))
        ],
    }
    return write_inputs(tmp_path_factory.mktemp("shop"), {**SMALL_BUSINESS, **tables})


def run(spark, input_dir: str, job_name: str) -> tuple[list[tuple], list[str]]:
    """Run a job and return its rows and executed plan nodes."""
    result = []

    def collect_rows(spark, input_dir: str) -> list[tuple]:
        result.extend(rows(find_jobs()[job_name](spark, input_dir)))
        return result

    return result, executed_nodes(spark, collect_rows, input_dir)


def query_reference_rows(input_dir: str, name: str) -> list[tuple]:
    return query(input_dir, f"SELECT * FROM {name}").fetchall()


def get_join_strategies(nodes: list[str], on: str) -> set[str]:
    return {
        match[1] for node in nodes if (match := re.match(rf"(\w+)Join \[{on}", node))
    }


def skewed_rows(spark):
    key_expr = "IF(id % 10 = 0, nullif(id DIV 10 % 1100, 5), id % 3) AS key"
    return spark.range(50_000, numPartitions=4).selectExpr(
        key_expr, "xxhash64(id) AS payload"
    )


def lookup_rows(spark):
    return spark.range(1200).selectExpr("nullif(id % 1000, 2) AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_partial_broadcast_matches_regular_join(spark, how):
    skewed_df = skewed_rows(spark)
    lookup_df = lookup_rows(spark)
    condition = expr("pmod(payload, 3) > value % 2")
    joined_df = PartialBroadcastLookup(lookup_df, "key").join(skewed_df, how, condition)
    expected_df = skewed_df.join(
        lookup_df.toDF("other", "value"), expr("key = other") & condition, how
    )
    assert "Union" in get_physical_plan(joined_df)
    assert rows(joined_df) == rows(expected_df.drop("other"))


def test_partial_broadcast_respects_threshold_and_avoids_shuffling_hot_keys(spark):
    skewed_df = skewed_rows(spark)
    lookup = PartialBroadcastLookup(lookup_rows(spark), "key")
    assert Lookup(
        lookup.table.join(lookup._busiest_keys(skewed_df), "key"), "key"
    ).is_broadcast
    bytes_before = shuffled_bytes(spark)
    lookup.join(skewed_df.filter("key != 2")).write.format("noop").mode(
        "overwrite"
    ).save()
    assert shuffled_bytes(spark) - bytes_before < 200_000


def test_uniform_keys_skip_partial_broadcast(spark):
    uniform_df = spark.range(400_000).selectExpr("id % 1000 AS key")
    assert "Union" not in get_physical_plan(
        PartialBroadcastLookup(lookup_rows(spark), "key").join(uniform_df)
    )


def test_rekeys_late_arriving_customers_with_partial_broadcast(spark, shop):
    result, nodes = run(spark, shop, "rekey_late_customers")
    assert result == [
        ("NEW", "Minorista", "South", 1, 2, date(2007, 3, 1), date(2007, 3, 1))
    ]
    assert get_join_strategies(nodes, PRICE_JOIN_PATTERN) == BOTH_JOIN_STRATEGIES


def test_fact_sales_uses_partial_broadcast_for_customer_join(spark, shop):
    fact_rows, nodes = run(spark, shop, "fact_sales")
    assert [row[0] for row in fact_rows] == list(range(1, len(fact_rows) + 1))
    assert_same_rows(
        [row[1:] for row in fact_rows], query_reference_rows(shop, "sales_fact_rows")
    )
    assert get_join_strategies(nodes, "customer_key.*Inner") == BOTH_JOIN_STRATEGIES


@pytest.mark.parametrize(
    "name",
    [
        "publish_staging_views",
        "sales_staging_refresh",
        "best_discounts",
        "customer_value_scores",
        "invoice_totals",
        "priced_lines",
    ],
)
def test_job_uses_partial_broadcast_for_price_join(spark, shop, name):
    result, nodes = run(spark, shop, name)
    assert_same_rows(result, query_reference_rows(shop, name))
    assert get_join_strategies(nodes, PRICE_JOIN_PATTERN) == BOTH_JOIN_STRATEGIES


def test_detects_hot_keys_with_a_few_dozen_rows_each(spark):
    key_expr = "IF(id < 3000, 940 + id % 60, id % 940) AS key"
    skewed_df = spark.range(4000, numPartitions=4).selectExpr(key_expr)
    joined_df = PartialBroadcastLookup(lookup_rows(spark), "key").join(
        skewed_df, "semi"
    )
    assert "Union" in get_physical_plan(joined_df)
    unshuffled_df = joined_df.select(spark_partition_id().alias("task")).filter(
        "task < 4"
    )
    assert unshuffled_df.count() > 2700


def shuffled_columns(df) -> set[str]:
    """Return the input column names of every hash-partitioned shuffle in the plan."""
    explain_mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode
    plan = df._jdf.queryExecution().explainString(explain_mode.fromString("formatted"))
    exchange_inputs = re.findall(
        r"\) Exchange\nInput.*\nArguments: hashpartitioning", plan
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_sales_view_prunes_unused_columns_before_shuffle(spark, shop, tmp_path):
    publish_staging_views(spark, shop, str(tmp_path))
    view_df = spark.table("stg_sales")
    valid_df = assemble_sales(Warehouse(spark, str(tmp_path))).filter("reason IS NULL")
    assert rows(view_df) == rows(valid_df.select(*view_df.columns))
    exchange_cols = shuffled_columns(view_df.select("invoice_id"))
    assert "customer_id" in exchange_cols
    assert exchange_cols.isdisjoint(
        {"sale_date", "product_id", "employee_id", "units", "unit_price"}
    )


def test_long_price_history_does_not_prevent_broadcasting_short_histories(
    spark, business_with
):
    sold_products = ["VOLATILE"] * 3000 + [f"P{n}" for n in range(20)] * 1000
    price_dates = [
        date.fromordinal(date(2006, 1, 1).toordinal() + n) for n in range(250)
    ]
    input_dir = business_with(
        raw_sales=[
            (f"I{n}", "2007-03-01", "C1", "E1", p, "1", "")
            for n, p in enumerate(sold_products)
        ],
        raw_prices=[("VOLATILE", str(day), str(n)) for n, day in enumerate(price_dates)]
        + [(f"P{n}", "2006-01-01", "2") for n in range(20)],
    )
    result, nodes = run(spark, input_dir, "sales_staging_refresh")
    assert_same_rows(result, query_reference_rows(input_dir, "sales_staging_refresh"))
    assert get_join_strategies(nodes, PRICE_JOIN_PATTERN) == BOTH_JOIN_STRATEGIES


def test_price_join_does_not_shuffle_duplicate_date_column(spark, shop):
    lines_df = priced_sales(Inputs(spark, shop)).select(
        "customer_id", "sale_date", "line_amount"
    )
    assert shuffled_columns(lines_df) & {"sale_date", "_day"} == {"sale_date"}


def test_price_join_keeps_invoice_lines_colocated_for_hot_products(
    spark, business_with, tmp_path
):
    line_items = [(f"I{n // 4}", f"P{n % 20}") for n in range(1000)]
    line_items += [(f"RARE{n}", f"P{n}") for n in range(20, 120)]
    input_dir = business_with(
        raw_sales=[
            (invoice, "2007-03-01", "C1", "E1", product, "1", "")
            for invoice, product in line_items
        ],
        raw_prices=[(f"P{n}", "2006-01-01", str(n)) for n in range(120)],
    )
    totals_df = invoice_totals(spark, input_dir, str(tmp_path))
    assert_same_rows(totals_df, query_reference_rows(input_dir, "invoice_totals"))
    lines_df = Warehouse(spark, str(tmp_path)).read("priced_lines")
    invoice_files_df = lines_df.select("invoice_id", input_file_name()).distinct()
    assert invoice_files_df.count() < 1.25 * totals_df.count()
