"""Expose warehouse tables and transforms to SQL users as catalog tables and temporary views."""

from pyspark.sql import DataFrame, SparkSession

from starwright.model.calendar import build_date_dimension
from starwright.model.customers import clean_customers, join_customer_places
from starwright.model.employees import clean_employees
from starwright.model.facts import build_inventory_candidates
from starwright.model.geography import clean_places
from starwright.model.products import clean_products
from starwright.model.schema import DIM_CUSTOMER_GEO, FACT_INVENTORY, FACT_SALES, TABLES
from starwright.model.warehouse import Warehouse
from starwright.operators.stacking import union_all, union_labelled
from starwright.plans.load_order import STEPS, load_missing_tables, load_tables
from starwright.plans.steps import build_sales_view
from starwright.sources.tables import Inputs
from starwright.storage.catalog import describe_table, register_table


def register_warehouse(warehouse: Warehouse, namespace: str) -> list[str]:
    """Register the loaded star schema tables in the catalog. Later loads keep them up to date."""
    return [
        register_table(warehouse, spec, namespace)
        for name, spec in TABLES.items()
        if name in warehouse
    ]


def warehouse_catalog(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    namespace: str = "warehouse",
) -> DataFrame:
    """Load and register the eight tables, then return their column metadata from the catalog."""
    warehouse = load_tables(
        Inputs(spark, source_dir), Warehouse(spark, warehouse_dir), *STEPS
    )
    return union_all(
        describe_table(spark, name) for name in register_warehouse(warehouse, namespace)
    )


def build_staging_views(inputs: Inputs, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return each table's transformed rows, without its own surrogate keys or unknown member.

    Nothing is materialized: the customer and fact views join the loaded tables at query time.
    """
    customers = clean_customers(inputs["raw_retail"], inputs["raw_wholesale"]).accepted
    products = warehouse.product_lookup()
    stock = build_inventory_candidates(
        inputs["raw_stock"], products, warehouse.calendar
    )
    return {
        "stg_geography": clean_places(inputs["raw_geography"]).accepted,
        "stg_date": build_date_dimension(inputs["raw_holidays"], warehouse.calendar),
        "stg_product": clean_products(
            inputs["raw_products"], warehouse.product_rules
        ).accepted,
        "stg_employee": clean_employees(inputs["raw_employees"]).accepted,
        "stg_customer": join_customer_places(
            customers, warehouse.members(DIM_CUSTOMER_GEO)
        ),
        "stg_inventory": stock.filter("reason IS NULL").select(
            *FACT_INVENTORY.attributes
        ),
        "stg_sales": build_sales_view(warehouse).select(*FACT_SALES.attributes),
    }


def publish_staging_views(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    namespace: str = "warehouse",
) -> DataFrame:
    """Register the seven transforms as temporary views and return their row counts via SQL.

    Upstream dimensions and auxiliary tables are loaded if missing from the warehouse. The
    dimensions are registered in `namespace` so that a query can join them to the views.
    Both reflect later loads published by this session.
    """
    inputs = Inputs(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_missing_tables(
        inputs, warehouse, *(name for name in STEPS if not name.startswith("fact_"))
    )
    register_warehouse(warehouse, namespace)
    views = {}

    def register_views(current_warehouse: Warehouse) -> None:
        views.update(build_staging_views(Inputs(spark, source_dir), current_warehouse))
        for name, view in views.items():
            view.createOrReplaceTempView(name)

    warehouse.keep_views_current(register_views)
    counts = {
        name: spark.sql(f"SELECT count(*) AS row_count FROM {name}") for name in views
    }
    return union_labelled("view_name", counts)
