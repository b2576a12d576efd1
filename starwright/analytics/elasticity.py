"""Price elasticity of demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, log, regr_sxx, regr_sxy, when

from starwright.functions.numbers import safe_divide
from starwright.model.pricing import priced_sales
from starwright.model.products import product_attributes
from starwright.sources.tables import Inputs


def price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the percent change in line quantity for a 1% price increase, per category.

    This is the least-squares slope of log units on log price, with product fixed effects so that
    only within-product price changes count. It is null if no product had two distinct prices.
    """
    inputs = Inputs(spark, source_dir)
    lines = priced_sales(inputs).filter("units > 0 AND unit_price > 0")
    log_units = log("units")
    log_price = log("unit_price")
    product_stats = lines.groupBy("product_id").agg(
        count("*").alias("observations"),
        regr_sxy(log_units, log_price).alias("co_variation"),
        regr_sxx(log_units, log_price).alias("price_variation"),
        (F.min("unit_price") < F.max("unit_price")).alias("was_repriced"),
    )
    categories = product_attributes(inputs["raw_products"], "category").distinct()
    slope = safe_divide(F.sum("co_variation"), F.sum("price_variation"))
    return (
        product_stats.join(categories, "product_id")
        .groupBy("category")
        .agg(
            F.sum("observations").alias("observations"),
            count("*").alias("products"),
            when(bool_or("was_repriced"), slope).alias("elasticity"),
        )
    )
