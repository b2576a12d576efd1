"""Reports on price history and daily demand.

Windows run over one row per product and date, so partition size is bounded by the number of dates,
even for high-volume products.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    lag,
    unix_date,
    when,
)
from pyspark.sql.window import WindowSpec

from starwright.functions.text import is_not_blank
from starwright.model.pricing import build_price_periods, join_price_period
from starwright.model.typed import parse_sales_lines
from starwright.operators.stacking import union_all
from starwright.sources.tables import Inputs


def _daily_units(raw_sales: DataFrame) -> DataFrame:
    return (
        parse_sales_lines(raw_sales)
        .groupBy("product_id", "sale_date")
        .agg(F.sum("units").alias("units"))
        .dropna()
    )


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    return (
        Window.partitionBy("product_id")
        .orderBy("_day")
        .rangeBetween(start_offset, end_offset)
    )


def price_validity_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return contiguous price periods per product; `valid_until` is exclusive, null if open-ended."""
    valid_until = when(col("valid_to") < date.max, date_add("valid_to", 1)).alias(
        "valid_until"
    )
    periods = build_price_periods(Inputs(spark, source_dir)["raw_prices"])
    return periods.select(
        "product_id", "valid_from", valid_until, "price_rows", "min_price", "max_price"
    )


def effective_price_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the effective date of the applicable price, if any, per product and sale date."""
    inputs = Inputs(spark, source_dir)
    daily_sales = (
        parse_sales_lines(inputs["raw_sales"])
        .groupBy("product_id", "sale_date")
        .agg(count("*").alias("line_count"))
    )
    return join_price_period(daily_sales.dropna(), inputs["raw_prices"]).select(
        *daily_sales.columns,
        col("valid_from").alias("price_date"),
        datediff("sale_date", "valid_from").alias("age_days"),
    )


def rolling_product_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return units sold per product and sale date, with trailing 7-day and 28-day totals."""
    daily_units = _daily_units(Inputs(spark, source_dir)["raw_sales"]).filter(
        is_not_blank("product_id")
    )
    window_7d = _day_range_window(-6, 0)
    window_28d = _day_range_window(-27, 0)
    return daily_units.withColumn("_day", unix_date("sale_date")).select(
        *daily_units.columns,
        F.sum("units").over(window_7d).alias("units_7d"),
        F.sum("units").over(window_28d).alias("units_28d"),
        count("*").over(window_28d).alias("active_days_28d"),
    )


def price_change_impact(
    spark: SparkSession, source_dir: str, window_days: int = 28
) -> DataFrame:
    """Compare units sold in the `window_days` days before and after each price change.

    The change date counts as after. If a date has multiple prices, the highest is used.
    """
    inputs = Inputs(spark, source_dir)
    price_window = Window.partitionBy("product_id").orderBy("valid_from")
    price_changes = build_price_periods(inputs["raw_prices"]).select(
        "product_id",
        col("valid_from").alias("change_date"),
        lag("max_price").over(price_window).alias("old_price"),
        col("max_price").alias("new_price"),
    )
    timeline = union_all(
        [
            price_changes.filter("old_price != new_price"),
            _daily_units(inputs["raw_sales"]),
        ]
    )
    return (
        timeline.withColumn("_day", unix_date(coalesce("change_date", "sale_date")))
        .select(
            *price_changes.columns,
            F.sum("units")
            .over(_day_range_window(-window_days, -1))
            .alias("units_before"),
            F.sum("units")
            .over(_day_range_window(0, window_days - 1))
            .alias("units_after"),
        )
        .filter(col("change_date").isNotNull())
        .fillna(0, ["units_before", "units_after"])
    )
