"""Reports on discount eligibility, rule uptake and allocation to products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, when

from starwright.functions.measures import TOTAL_AMOUNT, TOTAL_MONEY, percent_of
from starwright.functions.numbers import sum_or_zero
from starwright.model.invoices import (
    RULE_COLUMNS,
    aggregate_invoice_days,
    load_prices_and_rules,
)
from starwright.model.typed import parse_discount_rules, parse_sales_lines
from starwright.operators.lookups import Lookup
from starwright.operators.ranking import with_running_sum
from starwright.operators.stacking import union_all
from starwright.sources.tables import Inputs
from starwright.storage.scratch import checkpoint

# Invoices with more lines than this are summed in blocks instead of a single window partition.
_WINDOW_LINES = 100_000


def eligible_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every complete rule each invoice qualifies for; `is_best` flags the highest percent.

    Regardless of its size, an invoice is reduced to at most one row per rule before the comparison.
    """
    inputs = Inputs(spark, source_dir)
    prices, rules = load_prices_and_rules(inputs)
    matches = rules.matches(
        aggregate_invoice_days(prices.price(parse_sales_lines(inputs["raw_sales"])))
    )
    eligible = (
        matches.filter(col("rule_percent").isNotNull())
        .select("invoice_id", *RULE_COLUMNS, "invoice_gross")
        .distinct()
    )
    best_percent = F.max("rule_percent").over(Window.partitionBy("invoice_id"))
    return eligible.withColumn("is_best", col("rule_percent") == best_percent)


def discount_rule_uptake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each complete rule's eligible invoices, the invoices it applied to, and its cost.

    Ties on percent are broken by lowest threshold, then by earliest validity period.
    """
    precedence_window = Window.partitionBy("invoice_id").orderBy(
        desc("rule_percent"), "min_gross", "valid_from", "valid_to"
    )
    won_gross = when(row_number().over(precedence_window) == 1, col("invoice_gross"))
    eligible = eligible_discounts(spark, source_dir).withColumn("won_gross", won_gross)
    all_rules = parse_discount_rules(
        Inputs(spark, source_dir)["raw_discounts"]
    ).dropna()
    cost = percent_of(col("won_gross"), col("rule_percent"))
    return (
        union_all([eligible, all_rules])
        .groupBy(*RULE_COLUMNS)
        .agg(
            count("invoice_id").alias("eligible_invoices"),
            count("won_gross").alias("won_invoices"),
            sum_or_zero("won_gross").cast(TOTAL_AMOUNT).alias("won_gross"),
            sum_or_zero(cost).cast("decimal(32,2)").alias("discount_cost"),
        )
    )


def allocate_invoice_discount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each invoice's discount to its products in whole cents that sum to the exact total.

    Uses cumulative rounding in product ID order: each share is the rounded discount on the running
    total minus the amount already allocated. Every share is within one cent of its exact value.
    """
    inputs = Inputs(spark, source_dir)
    prices, rules = load_prices_and_rules(inputs)
    priced_lines = prices.price(parse_sales_lines(inputs["raw_sales"]))
    lines = checkpoint(
        priced_lines.select("invoice_id", "product_id", "sale_date", "line_amount")
    )
    invoices = rules.apply(aggregate_invoice_days(lines)).dropna(
        subset=["best_percent"]
    )
    discount_lookup = Lookup(invoices.drop("invoice_gross"), "invoice_id")
    product_amounts = (
        discount_lookup.join(lines)
        .groupBy("invoice_id", "product_id", "best_percent", "line_count")
        .agg(F.sum("line_amount").cast(TOTAL_AMOUNT).alias("product_amount"))
        .dropna()
    )
    is_large_invoice = col("line_count") > _WINDOW_LINES
    total = F.sum("product_amount")
    window = Window.partitionBy("invoice_id")
    running_totals = product_amounts.filter(~is_large_invoice).withColumns(
        {
            "running_sum": total.over(window.orderBy("product_id")),
            "group_sum": total.over(window),
        }
    )
    if discount_lookup.table.filter(is_large_invoice).count():
        large_invoices = product_amounts.filter(is_large_invoice)
        large_invoices = with_running_sum(
            large_invoices, "product_amount", ["product_id"], by=["invoice_id"]
        )
        running_totals = union_all([running_totals, large_invoices])
    running_sum = col("running_sum")
    percent = col("best_percent")
    share = percent_of(running_sum, percent) - percent_of(
        running_sum - col("product_amount"), percent
    )
    return running_totals.select(
        "invoice_id",
        "product_id",
        "product_amount",
        "best_percent",
        percent_of(col("group_sum"), percent)
        .cast(TOTAL_MONEY)
        .alias("invoice_discount"),
        share.cast(TOTAL_MONEY).alias("discount_share"),
    )
