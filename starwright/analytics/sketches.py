"""Approximate aggregations using fixed-size sketches, where exact results need a large shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    substring,
    trunc,
    year,
)

from starwright.functions.measures import TOTAL_AMOUNT
from starwright.functions.text import is_not_blank
from starwright.model.pricing import priced_sales
from starwright.model.products import product_attributes
from starwright.model.typed import ID_COLUMNS, parse_sales_lines, with_normalized_ids
from starwright.operators.heavy_values import find_heavy_hitters
from starwright.operators.lookups import Lookup
from starwright.sources.tables import Inputs
from starwright.storage.scratch import checkpoint
from starwright.storage.store import Store

# 2^14 registers give a standard error of 0.8%, in at most 8 KB per sketch.
_SKETCH_BITS = 14

PERCENTILES = (25, 50, 75, 90, 95, 99)

# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def approx_active_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers per category by month, by year and over all time.

    One HyperLogLog sketch per category and month is stored as `monthly_buyers`. Longer periods
    are computed by merging those sketches, without rescanning the sales.
    """
    inputs = Inputs(spark, source_dir)
    categories = product_attributes(inputs["raw_products"], "category").distinct()
    customer_sales = parse_sales_lines(inputs["raw_sales"]).filter(
        is_not_blank("customer_id")
    )
    lines = Lookup(categories, "product_id").join(customer_sales)
    sketches = lines.groupBy(
        "category", trunc("sale_date", "month").alias("month")
    ).agg(
        count("*").alias("line_count"),
        hll_sketch_agg("customer_id", _SKETCH_BITS).alias("buyers"),
    )
    with Store(spark, output_dir) as store:
        store.replace("monthly_buyers", sketches.dropna())
    month = col("month").cast("string")
    periods = explode(array(substring(month, 1, 7), substring(month, 1, 4), lit("all")))
    return (
        store.read("monthly_buyers")
        .withColumn("period_label", periods)
        .groupBy("category", "period_label")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
    )


def approx_invoice_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate yearly percentiles of gross invoice amounts to help set discount thresholds.

    The sketch uses floating point, so each estimate is joined back to an exact invoice amount.
    """
    invoices = checkpoint(
        priced_sales(Inputs(spark, source_dir))
        .groupBy("invoice_id")
        .agg(
            year(F.min("sale_date")).alias("year"),
            F.sum("line_amount").cast(TOTAL_AMOUNT).alias("gross"),
        )
        .dropna()
        .select("year", "gross", col("gross").cast("double").alias("estimate"))
    )
    probabilities = [level / 100 for level in PERCENTILES]
    yearly_stats = invoices.groupBy("year").agg(
        count("*").alias("invoices"),
        percentile_approx("estimate", probabilities, _PERCENTILE_ACCURACY).alias(
            "estimate"
        ),
    )
    levels = arrays_zip(lit(list(PERCENTILES)).alias("percentile_level"), "estimate")
    estimates = Lookup(
        yearly_stats.select("year", "invoices", inline(levels)), "year", "estimate"
    )
    return (
        estimates.join(invoices)
        .groupBy("year", "percentile_level", "invoices")
        .agg(F.min("gross").alias("approx_gross"))
    )


def approx_heavy_keys(
    spark: SparkSession, source_dir: str, min_percent: float = 1
) -> DataFrame:
    """Find invoice, customer, seller and product ids on at least `min_percent` of staged sales.

    A fixed-size sketch identifies candidate heavy hitters, and only their lines are counted.
    """
    ids = with_normalized_ids(
        Inputs(spark, source_dir)["raw_sales"].select(*ID_COLUMNS)
    )
    return find_heavy_hitters(ids, min_share=min_percent / 100)
