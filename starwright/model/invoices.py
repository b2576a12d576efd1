"""Invoice totals and invoice-level discounts."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starwright.functions.measures import (
    MONEY,
    TOTAL_AMOUNT,
    discount_amount,
    net_amount,
)
from starwright.functions.text import normalize_id
from starwright.model.pricing import PriceList
from starwright.model.typed import parse_discount_rules
from starwright.operators.periods import PeriodLookup, estimate_date_range
from starwright.session import run_concurrently
from starwright.sources.tables import Inputs

RULE_COLUMNS = ("valid_from", "valid_to", "min_gross", "rule_percent")

# Range join bin size: roughly one promotion's duration, so invoices join only to nearby rules.
RULE_BIN_DAYS = 16

_TOTAL_COLUMNS = ("line_count", "invoice_gross")


def aggregate_invoices(priced_lines: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `line_count` and unrounded `invoice_gross` per invoice and any extra `group_cols`.

    All priced lines are included, even if their product is missing from the catalogue.
    """
    return priced_lines.groupBy(
        normalize_id("invoice_id").alias("invoice_id"), *group_cols
    ).agg(
        count("*").alias("line_count"),
        F.sum("line_amount").cast(TOTAL_AMOUNT).alias("invoice_gross"),
    )


def aggregate_invoice_days(priced_lines: DataFrame) -> DataFrame:
    """Return one row per invoice and `sale_date`, with the invoice-level line count and gross.

    Lines are pre-aggregated by date, so even the largest invoice's window has only one row per day.
    """
    daily_totals = aggregate_invoices(priced_lines, "sale_date").filter(
        col("invoice_id").isNotNull()
    )
    return _with_invoice_totals(daily_totals)


def aggregate_dated_totals(priced_lines: DataFrame) -> DataFrame:
    """Like `aggregate_invoice_days`, but keep null invoice ids and add `is_first_day` per id."""
    row_number = F.row_number().over(
        Window.partitionBy("invoice_id").orderBy("sale_date")
    )
    daily_totals = aggregate_invoices(priced_lines, "sale_date").withColumn(
        "is_first_day", row_number == 1
    )
    return _with_invoice_totals(daily_totals)


def to_invoice_totals(dated_totals: DataFrame) -> DataFrame:
    """Derive the `aggregate_invoices` result from `aggregate_dated_totals` without a shuffle."""
    return dated_totals.filter("is_first_day").select("invoice_id", *_TOTAL_COLUMNS)


def _with_invoice_totals(daily_totals: DataFrame) -> DataFrame:
    invoice_window = Window.partitionBy("invoice_id")
    return daily_totals.withColumns(
        {name: F.sum(name).over(invoice_window) for name in _TOTAL_COLUMNS}
    )


class DiscountRules:
    """Discount rule lookup, built once and reused across batches of `aggregate_invoice_days` rows.

    An invoice qualifies if its gross meets the rule's threshold and any of its dates is within the
    validity period. Rules with a null threshold, start or end never match. Discounts do not stack.
    """

    def __init__(self, raw_discounts: DataFrame) -> None:
        rules = parse_discount_rules(raw_discounts)
        date_range = estimate_date_range(rules, "valid_from")
        self._periods = PeriodLookup(rules.distinct(), [], date_range, RULE_BIN_DAYS)

    def matches(self, invoice_days: DataFrame, how: str = "inner") -> DataFrame:
        """Join each invoice date to the rules that the invoice qualifies for on that date."""
        meets_threshold = col("invoice_gross") >= col("min_gross")
        return self._periods.join(invoice_days, "sale_date", how, meets_threshold)

    def best(self, invoice_days: DataFrame) -> DataFrame:
        """Return the highest discount, `best_percent`, for each qualifying invoice."""
        best_percent = F.max("rule_percent").alias("best_percent")
        return self.matches(invoice_days).groupBy("invoice_id").agg(best_percent)

    def apply(self, invoice_days: DataFrame) -> DataFrame:
        """Return each invoice's line count, gross and `best_percent` (null if no rule matches)."""
        invoices = self.matches(invoice_days, "left").groupBy(
            "invoice_id", "line_count", "invoice_gross"
        )
        return invoices.agg(F.max("rule_percent").alias("best_percent"))


def load_prices_and_rules(inputs: Inputs) -> tuple[PriceList, DiscountRules]:
    """Concurrently load the staged prices and discount rules needed to compute invoices."""
    prices, rules = run_concurrently(
        inputs.spark,
        partial(PriceList, inputs["raw_prices"]),
        partial(DiscountRules, inputs["raw_discounts"]),
    )
    return prices, rules


def invoice_amounts(invoices: DataFrame) -> DataFrame:
    """Compute gross, discount and net for the sales fact, rounded to cents; null on overflow."""
    gross = col("invoice_gross")
    percent = col("best_percent")
    return invoices.select(
        "invoice_id",
        gross.try_cast(MONEY).alias("invoice_gross"),
        discount_amount(gross, percent).try_cast(MONEY).alias("invoice_discount"),
        net_amount(gross, percent).try_cast(MONEY).alias("invoice_net"),
    )
