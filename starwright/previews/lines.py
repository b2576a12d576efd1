"""Previews of each step that transforms billed lines into fact rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from starwright.functions.measures import PERCENT, litres
from starwright.model.invoices import (
    RULE_COLUMNS,
    DiscountRules,
    invoice_amounts,
    aggregate_invoice_days,
    load_prices_and_rules,
    aggregate_invoices,
)
from starwright.model.pricing import priced_sales
from starwright.model.products import product_attributes
from starwright.model.schema import CALENDAR
from starwright.model.typed import (
    parse_billed_lines,
    parse_sales_lines,
    with_normalized_ids,
)
from starwright.operators.lookups import GrowingLookup, Lookup
from starwright.operators.members import UNKNOWN_KEY
from starwright.operators.periods import DateRange
from starwright.previews.members import employees_with_keys
from starwright.sources.databases import as_text
from starwright.sources.tables import Inputs
from starwright.storage.scratch import materialize_to_parquet


def extract_as_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the typed billing extract cast to strings, as it would be stored in staging."""
    return as_text(Inputs(spark, source_dir)["billing_extract"])


def line_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lines that have an effective price, with that price and the unrounded amount."""
    return priced_sales(Inputs(spark, source_dir))


def line_litres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales lines with their volume in litres, one row per matching catalogue row."""
    inputs = Inputs(spark, source_dir)
    products = Lookup(
        product_attributes(inputs["raw_products"], "capacity_litres"), "product_id"
    )
    lines = products.join(
        parse_sales_lines(inputs["raw_sales"]).select(
            "invoice_id", "product_id", "units"
        )
    )
    return lines.withColumn("litres", litres(col("units"), col("capacity_litres")))


def line_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each line with its seller's surrogate key, defaulting to the unknown member's key."""
    employees = employees_with_keys(spark, source_dir).filter(
        col("employee_key") != UNKNOWN_KEY
    )
    sellers = Lookup(
        with_normalized_ids(employees).select("employee_id", "employee_key"),
        "employee_id",
    )
    lines = parse_sales_lines(Inputs(spark, source_dir)["raw_sales"])
    keyed_lines = sellers.join(
        lines.select("invoice_id", "product_id", "employee_id"), "left"
    )
    return keyed_lines.fillna({"employee_key": UNKNOWN_KEY})


def invoice_gross_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the line count and unrounded gross amount for each invoice."""
    return aggregate_invoices(line_amounts(spark, source_dir))


def lines_with_gross(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each priced line joined to its invoice's gross amount."""
    priced_lines = line_amounts(spark, source_dir)
    lines = materialize_to_parquet(
        priced_lines.select("invoice_id", "product_id", "line_amount")
    )
    return GrowingLookup(
        aggregate_invoices(lines).drop("line_count"), "invoice_id"
    ).join(lines)


def _rules_and_days(
    spark: SparkSession, source_dir: str
) -> tuple[DiscountRules, DataFrame]:
    inputs = Inputs(spark, source_dir)
    prices, rules = load_prices_and_rules(inputs)
    return rules, aggregate_invoice_days(
        prices.price(parse_sales_lines(inputs["raw_sales"]))
    )


def qualifying_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each invoice and sale date to discount rules by validity period and threshold."""
    rules, invoice_days = _rules_and_days(spark, source_dir)
    return rules.matches(invoice_days).select(
        "invoice_id", "sale_date", "invoice_gross", *RULE_COLUMNS
    )


def best_discount_percents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the highest discount percentage for each invoice that qualifies for a rule."""
    rules, invoice_days = _rules_and_days(spark, source_dir)
    return rules.best(invoice_days)


def applied_discount_percents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every invoice with its best discount percentage, or 0 if no discount applies."""
    rules, invoice_days = _rules_and_days(spark, source_dir)
    percent = coalesce("best_percent", lit(0).cast(PERCENT))
    return rules.apply(invoice_days).withColumn("best_percent", percent)


def invoice_net_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each invoice's gross, discount and net amounts, rounded to cents independently."""
    return invoice_amounts(applied_discount_percents(spark, source_dir))


def sales_calendar(
    spark: SparkSession,
    source_dir: str,
    first_day: date = CALENDAR.first,
    last_day: date = CALENDAR.last,
) -> DataFrame:
    """Return the billed line count for every date from `first_day` to `last_day`."""
    lines = parse_billed_lines(Inputs(spark, source_dir)["raw_sales"])
    daily_counts = lines.groupBy("sale_date").agg(count("*").alias("line_count"))
    date_spine = DateRange(first_day, last_day).days(spark, "sale_date")
    return date_spine.join(daily_counts, "sale_date", "left").fillna(0)
