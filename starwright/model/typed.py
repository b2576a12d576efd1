"""Date and number parsing for the staged transaction tables. Unparseable values become null."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from starwright.functions.dates import read_iso_day, read_us_day
from starwright.functions.measures import PERCENT, PRICE
from starwright.functions.numbers import read_decimal, read_integer
from starwright.functions.text import is_not_blank, normalize_id
from starwright.operators.screening import screen

ID_COLUMNS = ("invoice_id", "customer_id", "employee_id", "product_id")

# Parsers for the date and numeric columns of each staging table.
COLUMN_PARSERS: dict[str, dict[str, Callable[[str], Column]]] = {
    "raw_sales": {"sale_time": read_iso_day, "quantity": read_integer},
    "raw_prices": {
        "effective_time": read_iso_day,
        "price": partial(read_decimal, decimal_type=PRICE),
    },
    "raw_discounts": {
        "valid_from": read_iso_day,
        "valid_to": read_iso_day,
        "min_gross": partial(read_decimal, decimal_type=PRICE),
        "percent": partial(read_decimal, decimal_type=PERCENT),
    },
    "raw_stock": {"stock_time": read_us_day, "variation": read_integer},
    "raw_employees": {"hire_date": read_us_day, "birth_date": read_us_day},
}


def parse_column(table: str, column: str) -> Column:
    """Parse a staging table column into its declared type."""
    return COLUMN_PARSERS[table][column](column)


def malformed_rows(raw_df: DataFrame, table: str) -> DataFrame:
    """Return rows where a non-blank date or number fails to parse, with a `reason` column."""
    rejection_rules = {
        f"malformed {column}": is_not_blank(column)
        & parse_column(table, column).isNull()
        for column in COLUMN_PARSERS[table]
    }
    return screen(raw_df, rejection_rules).rejected


def with_normalized_ids(df: DataFrame) -> DataFrame:
    """Normalize any business id columns in `df` so that equivalent ids compare equal."""
    return df.withColumns(
        {name: normalize_id(name) for name in ID_COLUMNS if name in df.columns}
    )


def parse_billed_lines(raw_sales: DataFrame) -> DataFrame:
    """Parse `sale_date` and `units` from raw sales lines, leaving other columns unchanged."""
    parsed_df = raw_sales.withColumns(
        {name: parse_column("raw_sales", name) for name in COLUMN_PARSERS["raw_sales"]}
    )
    return parsed_df.withColumnsRenamed({"sale_time": "sale_date", "quantity": "units"})


def parse_sales_lines(raw_sales: DataFrame) -> DataFrame:
    """Apply `parse_billed_lines` and normalize the business ids."""
    return with_normalized_ids(parse_billed_lines(raw_sales))


def parse_invoiced_lines(raw_sales: DataFrame) -> DataFrame:
    """Apply `parse_sales_lines` to rows with a non-null `invoice_id`."""
    return parse_sales_lines(raw_sales.dropna(subset=["invoice_id"]))


def parse_price_history(raw_prices: DataFrame) -> DataFrame:
    """Return each product's prices by effective date. The price itself may be null."""
    history = raw_prices.select(
        normalize_id("product_id").alias("product_id"),
        _evaluate_once(parse_column("raw_prices", "effective_time")).alias(
            "valid_from"
        ),
        parse_column("raw_prices", "price").alias("unit_price"),
    )
    return history.dropna(subset=["product_id", "valid_from"])


def parse_discount_rules(raw_discounts: DataFrame) -> DataFrame:
    """Parse each discount rule's validity period, minimum gross amount and `rule_percent`."""
    columns = [
        parse_column("raw_discounts", name).alias(name)
        for name in COLUMN_PARSERS["raw_discounts"]
    ]
    return raw_discounts.select(*columns).withColumnRenamed("percent", "rule_percent")


def parse_stock_counts(raw_stock: DataFrame) -> DataFrame:
    """Normalize ids and add parsed `stock_date` and `stock_quantity` alongside the raw columns.

    Despite its name, the source column `variation` holds the stock level, not a delta.
    """
    return (
        with_normalized_ids(raw_stock)
        .withColumn(
            "stock_date", _evaluate_once(parse_column("raw_stock", "stock_time"))
        )
        .withColumn("stock_quantity", parse_column("raw_stock", "variation"))
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so predicate pushdown cannot inline it into every filter."""
    return explode(array(expr))
