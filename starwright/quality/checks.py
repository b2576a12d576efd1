"""Validation of staging tables against the warehouse's declared types and constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    floor,
    inline,
    length,
    lit,
    struct,
    trim,
    when,
)

from starwright.functions.text import is_not_blank, normalize_id
from starwright.model.customers import clean_customers
from starwright.model.employees import clean_employees
from starwright.model.geography import TOWN_COLUMNS, clean_places, key_places_by_town
from starwright.model.invoices import aggregate_invoices
from starwright.model.pricing import priced_sales
from starwright.model.products import clean_products
from starwright.model.schema import (
    CALENDAR,
    DIM_CUSTOMER,
    DIM_CUSTOMER_GEO,
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    FACT_SALES,
)
from starwright.model.typed import COLUMN_PARSERS, parse_price_history, parse_column
from starwright.operators.constraints import find_orphan_keys, find_duplicate_keys
from starwright.operators.lookups import Lookup
from starwright.operators.stacking import aggregate_by_label, union_all, union_labelled
from starwright.sources.tables import Inputs

# Required string columns in each staging table, mapped to the width of their target column.
DECLARED_WIDTHS = {
    "raw_geography": DIM_CUSTOMER_GEO.widths,
    "raw_products": {
        "product_id": DIM_PRODUCT.widths["product_id"],
        "detail": DIM_PRODUCT.widths["detail"],
        "package": DIM_PRODUCT.widths["presentation"],
    },
    "raw_employees": {
        name: DIM_EMPLOYEE.widths[name] for name in ("employee_id", "full_name")
    },
    "raw_retail": {
        name: DIM_CUSTOMER.widths[name] for name in ("customer_id", "full_name")
    },
    "raw_wholesale": {
        "customer_id": DIM_CUSTOMER.widths["customer_id"],
        "company_name": DIM_CUSTOMER.widths["full_name"],
    },
    "raw_sales": {"invoice_id": FACT_SALES.widths["invoice_id"]},
}

# Maximum number of digits before the decimal point in a stored amount.
MONEY_DIGITS = 10


def _parse_metrics(table: str, column: str) -> list[Column]:
    is_present = coalesce(is_not_blank(column), lit(False))
    is_parseable = parse_column(table, column).isNotNull()
    return [
        count_if(~is_present).alias("missing_rows"),
        count_if(is_parseable).alias("readable_rows"),
        count_if(is_present & ~is_parseable).alias("malformed_rows"),
        F.min(when(is_present & ~is_parseable, col(column))).alias("first_malformed"),
    ]


def check_raw_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count missing, parseable and malformed values in each staged date and numeric column.

    The smallest malformed value is included as a sample for debugging.
    """
    inputs = Inputs(spark, source_dir)
    results = {}
    for table, columns in COLUMN_PARSERS.items():
        metrics = {column: _parse_metrics(table, column) for column in columns}
        results[table] = aggregate_by_label(inputs[table], "column_name", metrics)
    return union_labelled("table_name", results)


def _width_metrics(width: Column, declared_width: int) -> list[Column]:
    return [
        lit(declared_width).alias("declared_width"),
        count_if(width.isNull()).alias("null_rows"),
        count_if(width > declared_width).alias("too_wide_rows"),
        F.max(width).alias("widest"),
    ]


def check_column_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count values that violate the warehouse's not-null or column width constraints.

    Width is the trimmed character length for strings and the integer digit count for invoice gross.
    """
    inputs = Inputs(spark, source_dir)
    results = {}
    for table, widths in DECLARED_WIDTHS.items():
        metrics = {
            name: _width_metrics(length(trim(name)), width)
            for name, width in widths.items()
        }
        results[table] = aggregate_by_label(inputs[table], "column_name", metrics)

    integer_digits = length(floor(F.abs(F.round("invoice_gross", 2))).cast("string"))
    metrics = {"invoice_gross": _width_metrics(integer_digits, MONEY_DIGITS)}
    invoice_result = aggregate_by_label(
        aggregate_invoices(priced_sales(inputs)), "column_name", metrics
    )
    return union_labelled("table_name", {**results, "invoice_totals": invoice_result})


def _key_values(df: DataFrame, *key_columns: str) -> DataFrame:
    normalized = (normalize_id(col(column).cast("string")) for column in key_columns)
    return df.select(concat_ws("|", *normalized).alias("key_value"))


def check_unique_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate business keys, which fan out the fact rows that join to them.

    Checks product, employee and customer IDs, place (city, state) and price (product, date) keys.
    """
    inputs = Inputs(spark, source_dir)
    places = clean_places(inputs["raw_geography"]).accepted
    valid_customers = clean_customers(
        inputs["raw_retail"], inputs["raw_wholesale"]
    ).accepted
    customers = Lookup(
        key_places_by_town(places).select(*TOWN_COLUMNS), *TOWN_COLUMNS
    ).join(valid_customers, "left")
    keys = {
        "product": _key_values(
            clean_products(inputs["raw_products"]).accepted, "product_id"
        ),
        "employee": _key_values(
            clean_employees(inputs["raw_employees"]).accepted, "employee_id"
        ),
        "customer": _key_values(customers, "customer_id"),
        "place": _key_values(places, "city", "state"),
        "price": _key_values(
            parse_price_history(inputs["raw_prices"]), "product_id", "valid_from"
        ),
    }
    return find_duplicate_keys(
        union_labelled("key_name", keys), ["key_name", "key_value"]
    )


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """List orphan foreign keys in sales, stock and prices, and dates outside the calendar.

    `link_name` identifies the child table and parent dimension; `row_count` counts the orphan rows.
    """
    inputs = Inputs(spark, source_dir)

    def select_foreign_keys(
        child: str, table: str, date_column: str | None, *dimensions: str
    ) -> DataFrame:
        foreign_keys = {
            dimension: normalize_id(f"{dimension}_id") for dimension in dimensions
        }
        if date_column:
            foreign_keys["date"] = parse_column(table, date_column).cast("string")
        key_structs = [
            struct(lit(parent).alias("parent"), value.alias("key_value"))
            for parent, value in foreign_keys.items()
        ]
        return inputs[table].select(
            lit(child).alias("child"), inline(array(*key_structs))
        )

    child_keys = [
        select_foreign_keys(
            "sales", "raw_sales", "sale_time", "product", "customer", "employee"
        ),
        select_foreign_keys("stock", "raw_stock", "stock_time", "product"),
        select_foreign_keys("price", "raw_prices", None, "product"),
    ]
    customers = clean_customers(inputs["raw_retail"], inputs["raw_wholesale"]).accepted
    parent_keys = {
        "product": _key_values(
            clean_products(inputs["raw_products"]).accepted, "product_id"
        ),
        "employee": _key_values(
            clean_employees(inputs["raw_employees"]).accepted, "employee_id"
        ),
        "customer": _key_values(customers, "customer_id"),
        "date": _key_values(CALENDAR.days(spark, "day"), "day"),
    }
    orphans = find_orphan_keys(
        union_all(child_keys),
        union_labelled("parent", parent_keys),
        ["parent", "key_value"],
    )
    return orphans.select(
        concat_ws("_", "child", "parent").alias("link_name"), "key_value", "row_count"
    )
