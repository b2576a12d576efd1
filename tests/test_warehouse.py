"""Full loads: hand-calculated sample results, failure recovery, the catalog and stored reports."""

from dataclasses import replace
from decimal import Decimal

import pytest

from starwright.model.products import STANDARD_RULES
from starwright.model.schema import TABLES
from starwright.model.warehouse import ConstraintViolation, Warehouse
from starwright.plans import steps
from starwright.plans.load_order import STEPS, load_tables
from starwright.plans.publishing import (
    publish_staging_views,
    register_warehouse,
    warehouse_catalog,
)
from starwright.plans.refresh import refresh_warehouse
from starwright.sources.tables import Inputs
from starwright.star import open_star
from starwright.star.derived import DerivedStar
from starwright.star.slicers import Slicers
from starwright.star.stored import StoredStar
from tests.samples import SMALL_BUSINESS
from tests.support import assert_same_rows, get_physical_plan, query, rows, write_inputs


@pytest.fixture(scope="module")
def small(spark, small_dir, tmp_path_factory) -> Warehouse:
    location = str(tmp_path_factory.mktemp("small-warehouse"))
    refresh_warehouse(spark, small_dir, location)
    return Warehouse(spark, location)


@pytest.fixture(scope="module")
def loaded(spark, odd_dir, tmp_path_factory) -> str:
    location = str(tmp_path_factory.mktemp("odd-warehouse"))
    refresh_warehouse(spark, odd_dir, location)
    return location


def test_fact_sales_matches_hand_calculated_rows(small):
    def make_row(keys, invoice_id, units, measures):
        return *keys, invoice_id, units, *map(Decimal, measures.split())

    fact = small.read("fact_sales").select(*TABLES["fact_sales"].attributes)
    assert rows(fact) == [
        # I1's other line has no effective price yet; a discount with no end date never applies.
        make_row((20060301, 1, 1, 1, 2), "I1", 2, "2 10.00 20.00 0 20.00"),
        # Price lookup ignores time of day; the gross just meets the higher discount's threshold.
        make_row((20070101, 1, 3, 1, 1), "I2", 10, "10 10.01 100.10 5.01 95.10"),
        # The invoice gross includes a line with an unknown product and repeats on both loaded rows.
        make_row((20090630, 2, 2, -1, -1), "I3", 4, "1.32 2.50 20.94 2.09 18.84"),
        make_row((20090630, 3, 2, -1, -1), "I3", 4, "8 1.23 20.94 2.09 18.84"),
        # The customer is missing from the dimension and the discount expired the day before.
        make_row((20090701, 1, -1, 1, -1), "I4", 3, "3 10.01 30.03 0 30.03"),
    ]


def test_every_candidate_row_is_loaded_or_rejected_with_a_reason(
    spark, odd_dir, loaded
):
    warehouse = Warehouse(spark, loaded)
    rejected = warehouse.read("fact_sales.rejected")
    [(candidate_count,)] = query(
        odd_dir, "SELECT sum(expanded_rows) FROM audit_lookup_fanout"
    ).fetchall()
    assert warehouse.read("fact_sales").count() + rejected.count() == candidate_count
    assert {
        ("ANCIENT", "day outside the calendar"),
        ("BAD", "unreadable quantity"),
        ("NULL PRICE", "unreadable price"),
        ("HUGE LITRES", "litres out of range"),
        ("HUGE GROSS", "invoice amount out of range"),
        ("HUGE DISCOUNT", "invoice amount out of range"),
    } <= set(rows(rejected.select("invoice_id", "reason")))


@pytest.mark.parametrize(
    "slicers", [Slicers(), Slicers(region=["Unknown"], year=[2007])]
)
def test_stored_and_derived_stars_return_same_rows(spark, odd_dir, loaded, slicers):
    stored = open_star(spark, loaded, slicers)
    derived = open_star(spark, odd_dir, slicers)
    assert isinstance(stored, StoredStar) and isinstance(derived, DerivedStar)
    sales_cols = [
        "sale_date",
        "invoice_id",
        "product_id",
        "is_diet",
        "customer_id",
        "birth_date",
    ]
    sales_cols += [
        "customer_type",
        "employee_id",
        "city",
        "region",
        "litres",
        "unit_price",
    ]
    assert stored.sales(*sales_cols).count()
    assert_same_rows(stored.sales(*sales_cols), derived.sales(*sales_cols))
    inventory_cols = [
        "stock_date",
        "year",
        "month",
        "product_id",
        "category",
        "stock_quantity",
    ]
    assert_same_rows(
        stored.inventory(*inventory_cols), derived.inventory(*inventory_cols)
    )


def test_slicers_reject_bare_string_value():
    with pytest.raises(TypeError, match="list of values"):
        Slicers(region="East")


def test_stored_report_prunes_partitions_and_columns(spark, loaded):
    sales = open_star(spark, loaded, Slicers(year=[2007])).sales("month", "litres")
    assert "Join" not in get_physical_plan(sales)
    assert "= 2007)]" in get_physical_plan(sales).partition("PartitionFilters")[2]
    assert "ReadSchema: struct<date_key:int,litres:decimal(12,3)>" in get_physical_plan(
        sales
    )


def test_failed_load_is_not_published_and_resume_skips_completed_steps(
    spark, small_dir, small, tmp_path, monkeypatch
):
    def load_then_fail(inputs, warehouse):
        steps.load_invoice_totals(inputs, warehouse)
        raise ConnectionError("lost the cluster")

    def count_writes() -> dict[str, int]:
        return {name: len(list((tmp_path / name).glob("write=*"))) for name in STEPS}

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setitem(STEPS, "invoice_totals", load_then_fail)
        refresh_warehouse(spark, small_dir, str(tmp_path), load_id="monday")
    assert not Warehouse(spark, str(tmp_path)).tables

    resumed_rows = rows(
        refresh_warehouse(spark, small_dir, str(tmp_path), load_id="monday")
    )
    assert (
        rows(refresh_warehouse(spark, small_dir, str(tmp_path), load_id="monday"))
        == resumed_rows
    )
    assert count_writes() == {**dict.fromkeys(STEPS, 1), "invoice_totals": 2}
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.release == 1
    for name in small.tables:
        assert_same_rows(warehouse.read(name), small.read(name))


def test_duplicate_id_policy_fans_out_deduplicates_or_raises(spark, tmp_path):
    products = [*SMALL_BUSINESS["raw_products"], ("p1", "Diet Cola", "2 Liter")]
    inputs = Inputs(
        spark, write_inputs(tmp_path, {**SMALL_BUSINESS, "raw_products": products})
    )

    def load_product_keys(policy: str) -> list[tuple]:
        warehouse = Warehouse(spark, repeated_ids=policy)
        load_tables(inputs, warehouse, "dim_product", "fact_inventory")
        return rows(warehouse.read("fact_inventory").select("product_key"))

    assert load_product_keys("all") == [(1,), (1,), (4,), (4,)]
    assert load_product_keys("first") == [(1,), (1,)]
    with pytest.raises(ConstraintViolation, match="'P1'"):
        load_product_keys("error")
    with pytest.raises(ValueError, match="must be one of"):
        load_product_keys("last")


def test_product_rules_can_be_overridden(spark, small_dir):
    rules = replace(
        STANDARD_RULES,
        categories={"Fizzy": ["%cola%", "root%"]},
        other_category="Still",
    )
    warehouse = Warehouse(spark, product_rules=rules)
    products = load_tables(Inputs(spark, small_dir), warehouse, "dim_product").read(
        "dim_product"
    )
    assert rows(products.select("category")) == [("Fizzy",), ("Fizzy",), ("Still",)]


def test_catalog_describes_every_column(spark, small_dir, tmp_path):
    catalog_rows = warehouse_catalog(
        spark, small_dir, str(tmp_path), namespace="described"
    ).collect()
    assert len(catalog_rows) == 59
    assert {row.column_name for row in catalog_rows if row.is_primary} == {
        spec.key for spec in TABLES.values()
    }
    assert sum(row.parent_table is not None for row in catalog_rows) == 8
    nullable_cols = [row for row in catalog_rows if not row.is_required]
    assert {
        (row.table_name, row.column_name): row.null_rows for row in nullable_cols
    } == {
        ("dim_customer", "birth_date"): 3,
        ("dim_employee", "birth_date"): 2,
        ("dim_employee", "category"): 1,
        ("dim_employee", "education_level"): 1,
        ("dim_employee", "gender"): 1,
        ("dim_employee", "hire_date"): 1,
    }
    assert not any(row.null_rows for row in catalog_rows if row.is_required)
    assert (
        "fact_sales",
        "litres",
        "decimal(12,3)",
        True,
        False,
        None,
        0,
    ) in catalog_rows
    assert ("fact_sales", "invoice_id", "string", True, False, None, 0) in catalog_rows
    assert ("fact_sales", "date_key", "int", True, False, "dim_date", 0) in catalog_rows
    assert (
        spark.table("described.fact_sales").filter("partition_year = 2009").count() == 3
    )


def test_catalog_never_replaces_a_managed_table(spark, small):
    spark.sql("CREATE DATABASE occupied")
    spark.range(1).write.saveAsTable("occupied.dim_customer_geo")
    with pytest.raises(ValueError, match="not an external table"):
        register_warehouse(small, "occupied")
    assert spark.table("occupied.dim_customer_geo").count() == 1


def test_staging_views_read_and_join_loaded_dimensions(spark, small_dir, small):
    publish_staging_views(spark, small_dir, small.location, namespace="star")
    assert any(
        "/dim_customer/" in path for path in spark.table("stg_sales").inputFiles()
    )
    assert "ExistingRDD" not in get_physical_plan(spark.table("stg_sales"))
    units_by_category = spark.sql(
        "SELECT category, sum(units) "
        "FROM stg_sales JOIN star.dim_product USING (product_key) GROUP BY category"
    )
    assert rows(units_by_category) == [("Beer", 4), ("Cola", 15), ("Juices", 4)]
