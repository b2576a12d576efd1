"""Jobs that load part of the warehouse, along with its upstream dependencies.

Each job reads the staging tables at `source_dir`, overwrites its tables in the warehouse at
`warehouse_dir` (a scratch warehouse by default) and returns the stored rows with foreign keys
resolved to business ids.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starwright.functions.measures import TOTAL_AMOUNT
from starwright.functions.numbers import sum_or_zero
from starwright.model.facts import INVOICE_AMOUNTS
from starwright.model.geography import PLACE_COLUMNS
from starwright.model.schema import CALENDAR, DIM_CUSTOMER_GEO, DIM_SALE_GEO
from starwright.model.warehouse import Warehouse
from starwright.operators.lookups import Lookup
from starwright.operators.members import UNKNOWN_KEY
from starwright.operators.periods import DateRange
from starwright.operators.stacking import union_labelled
from starwright.plans.load_order import INVENTORY_DIMENSIONS, SALES_TABLES, load_tables
from starwright.sources.tables import Inputs
from starwright.star.stored import StoredStar

# Auxiliary sales tables in build order, mapped to the column summed for their control total.
AUXILIARY_TABLES = {
    "priced_lines": "line_amount",
    "invoice_totals": "invoice_gross",
    "best_discounts": "best_percent",
}


def _load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, *names: str
) -> Warehouse:
    return load_tables(
        Inputs(spark, source_dir), Warehouse(spark, warehouse_dir), *names
    )


def dim_geography(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load both role-playing geography dimensions and return their union, tagged by `geo_role`."""
    warehouse = _load(
        spark, source_dir, warehouse_dir, "dim_customer_geo", "dim_sale_geo"
    )
    dimensions_by_role = {
        role: warehouse.read(spec.name).withColumnRenamed(spec.key, "geo_key")
        for role, spec in {"customer": DIM_CUSTOMER_GEO, "sale": DIM_SALE_GEO}.items()
    }
    is_unknown = (col("geo_key") == UNKNOWN_KEY).alias("is_unknown")
    return union_labelled("geo_role", dimensions_by_role).select(
        "geo_role", *PLACE_COLUMNS, is_unknown, "geo_key"
    )


def dim_date(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = CALENDAR.first,
    last_day: date = CALENDAR.last,
) -> DataFrame:
    """Load the date dimension from `first_day` to `last_day`, with weekend and holiday flags."""
    warehouse = Warehouse(spark, warehouse_dir, calendar=DateRange(first_day, last_day))
    return load_tables(Inputs(spark, source_dir), warehouse, "dim_date").read(
        "dim_date"
    )


def dim_product(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the product dimension, parsing category, packaging, diet flag and capacity from text."""
    return _load(spark, source_dir, warehouse_dir, "dim_product").read("dim_product")


def dim_employee(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the employee dimension, with an unknown member for unmatched sellers."""
    return _load(spark, source_dir, warehouse_dir, "dim_employee").read("dim_employee")


def dim_customer(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load retail and wholesale customers as one dimension and return it joined to geography."""
    warehouse = _load(
        spark, source_dir, warehouse_dir, "dim_customer_geo", "dim_customer"
    )
    geo_lookup = Lookup(
        warehouse.read("dim_customer_geo"), "customer_geo_key", live=True
    )
    return geo_lookup.join(warehouse.read("dim_customer")).drop("customer_geo_key")


def priced_lines(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load sales lines with the price effective on their sale date, dropping unpriced lines."""
    return _load(spark, source_dir, warehouse_dir, "priced_lines").read("priced_lines")


def invoice_totals(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate priced lines into the invoice totals that are compared with discount thresholds."""
    warehouse = _load(
        spark, source_dir, warehouse_dir, "priced_lines", "invoice_totals"
    )
    return warehouse.read("invoice_totals")


def best_discounts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the highest discount percentage that each invoice qualifies for."""
    return _load(spark, source_dir, warehouse_dir, *AUXILIARY_TABLES).read(
        "best_discounts"
    )


def sales_staging_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the three auxiliary sales tables and return a row count and control total for each.

    The first two totals must match, and row counts must not increase from one table to the next.
    """
    warehouse = _load(spark, source_dir, warehouse_dir, *AUXILIARY_TABLES)
    control_totals = {
        name: warehouse.read(name).agg(
            count("*").alias("row_count"),
            sum_or_zero(column).cast(TOTAL_AMOUNT).alias("control_total"),
        )
        for name, column in AUXILIARY_TABLES.items()
    }
    return union_labelled("table_name", control_totals)


def fact_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the sales fact table: priced lines with their dimensions, litres and invoice amounts."""
    warehouse = _load(spark, source_dir, warehouse_dir, *SALES_TABLES)
    return StoredStar(warehouse).sales(
        "sales_key",
        "date_key",
        "invoice_id",
        "product_id",
        "customer_id",
        "employee_id",
        "postal_code",
        "region",
        "units",
        "litres",
        "unit_price",
        *INVOICE_AMOUNTS,
    )


def fact_inventory(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the inventory fact table: valid stock counts for products in the product dimension."""
    warehouse = _load(
        spark, source_dir, warehouse_dir, *INVENTORY_DIMENSIONS, "fact_inventory"
    )
    return StoredStar(warehouse).inventory(
        "inventory_key", "date_key", "product_id", "stock_quantity"
    )
