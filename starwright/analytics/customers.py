"""Customer analytics: RFM scoring, cohort retention, identity resolution and segmentation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    months_between,
    trunc,
    unix_date,
    when,
)

from starwright.functions.measures import TOTAL_AMOUNT
from starwright.functions.numbers import safe_divide, sum_or_zero
from starwright.functions.text import is_not_blank, normalize_name
from starwright.model.customers import union_customers
from starwright.model.pricing import priced_sales
from starwright.model.products import product_attributes
from starwright.model.schema import CALENDAR
from starwright.model.typed import parse_sales_lines
from starwright.operators.clustering import cluster_shares
from starwright.operators.components import connected_components
from starwright.operators.lookups import Lookup
from starwright.operators.ranking import rank_distinct_values
from starwright.sources.tables import Inputs
from starwright.storage.scratch import checkpoint

MAX_SCORE = 5

_IDENTITY_COLUMNS = ("full_name", "postal_code")

CATEGORY_SHARES = {
    "cola_share": "Cola",
    "beer_share": "Beer",
    "soda_share": "Soda",
    "juices_share": "Juices",
    "energy_share": "Energy Drinks",
    "other_share": "Otros",
}


def customer_value_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each buying customer from 1 to 5 on recency, frequency and gross revenue (RFM).

    Scores are quintiles over all customers, and ties get the same score. Values are ranked
    exactly, but only each score's minimum value is collected to the driver.
    """
    lines = priced_sales(Inputs(spark, source_dir)).dropna(
        subset=["invoice_id", "line_amount"]
    )
    valid_lines = lines.filter(
        is_not_blank("customer_id") & CALENDAR.contains(col("sale_date"))
    )
    customers = checkpoint(
        valid_lines.groupBy("customer_id").agg(
            F.max("sale_date").alias("last_date"),
            count_distinct("invoice_id").alias("invoices"),
            F.sum("line_amount").cast(TOTAL_AMOUNT).alias("revenue"),
        )
    )
    metrics = {
        "recency_score": unix_date("last_date").cast(TOTAL_AMOUNT),
        "frequency_score": col("invoices").cast(TOTAL_AMOUNT),
        "revenue_score": col("revenue"),
    }
    values = customers.withColumns(metrics).unpivot([], list(metrics), "name", "value")
    score = expr(f"1 + {MAX_SCORE} * rows_before DIV group_rows").alias("score")
    thresholds = (
        rank_distinct_values(values, "value", by=["name"])
        .groupBy("name", score)
        .agg(F.min("value"))
    )

    scores = {name: lit(1) for name in metrics}
    for name, quintile, min_value in sorted(thresholds.collect()):
        scores[name] = when(metrics[name] >= min_value, quintile).otherwise(
            scores[name]
        )
    return customers.withColumns(scores)


def get_purchase_lines(raw_sales: DataFrame) -> DataFrame:
    """Return sales lines with a customer id and positive units, which excludes returns."""
    return parse_sales_lines(raw_sales).filter(
        is_not_blank("customer_id") & (col("units") > 0)
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase.

    Purchases are deduplicated to one row per customer and month before any window is applied.
    """
    active_months = (
        get_purchase_lines(Inputs(spark, source_dir)["raw_sales"])
        .filter(CALENDAR.contains(col("sale_date")))
        .select("customer_id", trunc("sale_date", "month").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn("months_since", months_between("month", "cohort_month").cast("int"))
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn(
            "retention", safe_divide(col("active_customers"), col("cohort_size"))
        )
    )


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster ids that belong to the same customer, using the smallest as the cluster id.

    Ids with the same name and postal code are linked transitively, across both the retail and
    wholesale tables.
    """
    inputs = Inputs(spark, source_dir)
    records = checkpoint(
        union_customers(inputs["raw_retail"], inputs["raw_wholesale"])
        .filter(is_not_blank("customer_id"))
        .select(
            *(
                normalize_name(name).alias(name)
                for name in ("customer_id", *_IDENTITY_COLUMNS)
            )
        )
        .distinct()
    )
    members = connected_components(_build_identity_edges(records)).toDF(
        "customer_id", "component"
    )
    clusters = members.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    linked_ids = Lookup(clusters, "component").join(members)
    all_customers = (
        records.select("customer_id").distinct().join(linked_ids, "customer_id", "left")
    )
    return all_customers.select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _build_identity_edges(records: DataFrame) -> DataFrame:
    """Link each id to the smallest id with its name and postal code, avoiding all-pairs edges."""
    complete_records = records.filter(
        is_not_blank("full_name") & is_not_blank("postal_code")
    )
    duplicate_keys = (
        complete_records.groupBy(*_IDENTITY_COLUMNS)
        .agg(F.min("customer_id").alias("first_id"), count("*").alias("ids"))
        .filter("ids > 1")
    )
    return (
        Lookup(duplicate_keys, *_IDENTITY_COLUMNS)
        .join(complete_records)
        .select("customer_id", "first_id")
    )


def segment_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customers into up to six segments by each category's share of units purchased."""
    inputs = Inputs(spark, source_dir)

    def category_share(category: str) -> Column:
        units = sum_or_zero(when(col("category") == category, col("units")))
        return safe_divide(units, F.sum("units"))

    shares = [
        category_share(category).alias(name)
        for name, category in CATEGORY_SHARES.items()
    ]
    features = checkpoint(
        Lookup(product_attributes(inputs["raw_products"], "category"), "product_id")
        .join(get_purchase_lines(inputs["raw_sales"]))
        .groupBy("customer_id")
        .agg(F.sum("units").alias("units"), *shares)
    )
    return features.withColumn(
        "segment", cluster_shares(features, list(CATEGORY_SHARES))
    )
