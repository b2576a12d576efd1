"""Dimension lookups and rejection rules for the sales and inventory fact tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from starwright.functions.dates import date_key
from starwright.functions.measures import MONEY, litres
from starwright.functions.rules import case_when
from starwright.model.typed import ID_COLUMNS, parse_stock_counts, with_normalized_ids
from starwright.operators.lookups import Lookup, Probe
from starwright.operators.members import UNKNOWN_KEY
from starwright.operators.periods import DateRange

INVOICE_AMOUNTS = ("invoice_gross", "invoice_discount", "invoice_net")


@dataclass(frozen=True)
class SalesDimensions:
    """Dimension lookups keyed by normalized id. The customer lookup provides the sale location."""

    products: Lookup
    customers: Lookup
    employees: Lookup

    def attach(self, priced_lines: DataFrame, probe: Probe) -> DataFrame:
        """Join priced lines to their dimensions and add `litres`.

        A matching product is required, while customer and employee are optional. Duplicate ids in
        a dimension fan out the line. For `probe`, see `Lookup.join`.
        """
        lines = self.products.join(priced_lines, probe=probe)
        lines = self.employees.join(lines, "left", probe=probe)
        return with_measures(self.customers.join(lines, "left", probe=probe))


def with_measures(lines: DataFrame) -> DataFrame:
    """Derive `litres` from units and product capacity, and round `unit_price` to cents."""
    return lines.withColumns(
        {
            "litres": litres(col("units"), col("capacity_litres")),
            "unit_price": col("unit_price").cast(MONEY),
        }
    )


def line_rejection_rules(calendar: DateRange) -> dict[str, Column]:
    """Return the line-level rejection conditions for the sales fact, keyed by reason."""
    return {
        "day outside the calendar": ~calendar.contains(col("sale_date")),
        "unreadable quantity": col("units").isNull(),
        "unreadable price": col("unit_price").isNull(),
        "litres out of range": col("litres").isNull(),
    }


def invoice_out_of_range() -> Column:
    """Check whether any invoice amount is null (e.g. on overflow), which rejects all its lines."""
    gross_is_null, discount_is_null, net_is_null = (
        col(name).isNull() for name in INVOICE_AMOUNTS
    )
    return gross_is_null | discount_is_null | net_is_null


def build_sales_candidates(
    priced_lines: DataFrame,
    invoices: Lookup,
    dimensions: SalesDimensions,
    calendar: DateRange,
) -> DataFrame:
    """Build sales fact rows before row numbering, with a rejection `reason` on invalid rows.

    `invoices` looks up `invoice_amounts`, and `dimensions` the surrogate keys. Lines with an
    unmatched customer keep the billed id as `unlisted_customer_id` for a later backfill.
    """
    lines, probe = _prepare_invoiced_lines(priced_lines)
    # The invoice lookup is the first to need a shuffle, so join it while the rows are still narrow.
    sales = dimensions.attach(invoices.join(lines, probe=probe), probe)
    return sales.select(
        *_sales_columns(),
        when(col("customer_key").isNull(), col("customer_id")).alias(
            "unlisted_customer_id"
        ),
        case_when(_sales_rejection_rules(calendar)).alias("reason"),
    )


def build_valid_sales(
    priced_lines: DataFrame,
    invoices: Lookup,
    dimensions: SalesDimensions,
    calendar: DateRange,
) -> DataFrame:
    """Return the valid rows of `build_sales_candidates`, using a plan suited to column pruning.

    Broadcast joins run first and each rejection rule is a separate filter that Spark can push
    down. Shuffles then include only the join keys and the selected columns.
    """
    sales, probe = _prepare_invoiced_lines(priced_lines)
    joins = [
        (dimensions.customers, "left"),
        (invoices, "inner"),
        (dimensions.employees, "left"),
        (dimensions.products, "inner"),
    ]
    for lookup, how in sorted(joins, key=lambda join: not join[0].is_broadcast):
        sales = lookup.join(sales, how, probe=probe)
    sales = with_measures(sales)
    for is_rejected in _sales_rejection_rules(calendar).values():
        sales = sales.filter(~is_rejected.eqNullSafe(True))
    return sales.select(*_sales_columns())


def _prepare_invoiced_lines(priced_lines: DataFrame) -> tuple[DataFrame, Probe]:
    lines = with_normalized_ids(priced_lines.filter(col("invoice_id").isNotNull()))
    return lines, Probe.of(lines.select(*ID_COLUMNS))


def _sales_rejection_rules(calendar: DateRange) -> dict[str, Column]:
    return {
        **line_rejection_rules(calendar),
        "invoice amount out of range": invoice_out_of_range(),
    }


def _sales_columns() -> list[Column | str]:
    optional_keys = ("customer_key", "employee_key", "sale_geo_key")
    return [
        date_key("sale_date").alias("date_key"),
        "product_key",
        *(coalesce(key, lit(UNKNOWN_KEY)).alias(key) for key in optional_keys),
        "invoice_id",
        "units",
        "litres",
        "unit_price",
        *INVOICE_AMOUNTS,
    ]


def stock_rejection_reason(calendar: DateRange) -> Column:
    """Return the rejection reason for a `parse_stock_counts` row, or null if it is valid."""
    return case_when(
        {
            "unreadable day": col("stock_date").isNull(),
            "day outside the calendar": ~calendar.contains(col("stock_date")),
            "unreadable quantity": col("stock_quantity").isNull(),
        }
    )


def build_inventory_candidates(
    raw_stock: DataFrame, products: Lookup, calendar: DateRange
) -> DataFrame:
    """Build one row per stock count and matching product row, with a `reason` on invalid rows.

    Stock counts with no matching product are dropped.
    """
    return products.join(parse_stock_counts(raw_stock)).withColumns(
        {"date_key": date_key("stock_date"), "reason": stock_rejection_reason(calendar)}
    )
