"""Audits of source data and business rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, regexp_extract, when

from starwright.functions.measures import TOTAL_AMOUNT
from starwright.functions.numbers import sum_or_zero
from starwright.functions.text import normalize_id, trim_lower
from starwright.model.invoices import RULE_BIN_DAYS, RULE_COLUMNS
from starwright.model.products import STANDARD_RULES, validate_products
from starwright.model.schema import DIM_PRODUCT
from starwright.model.typed import (
    parse_discount_rules,
    parse_price_history,
    parse_sales_lines,
)
from starwright.operators.lookups import Lookup
from starwright.operators.periods import (
    PeriodLookup,
    estimate_date_range,
    with_overlap_count,
)
from starwright.sources.tables import RAW_COLUMNS, Inputs

# Matches a number and a volume unit, e.g. '330 cm3' or '1.5l'.
_STATED_VOLUME = r"([0-9]+(?:\.[0-9]+)?) *(ml|cc|cm3|l)"


def audit_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """List products repeated on an invoice, which violates the fact table's declared grain.

    Exact duplicates, most likely redelivered, are labelled 'copies'; differing rows, 'conflict'.
    """
    grain = ["invoice_id", "product_id"]
    lines = Inputs(spark, source_dir)["raw_sales"].dropna(subset=grain)
    versions = (
        lines.withColumns({name: normalize_id(name) for name in grain})
        .groupBy(*RAW_COLUMNS["raw_sales"])
        .count()
    )
    key_counts = versions.groupBy(*grain).agg(
        F.sum("count").alias("row_count"), count("*").alias("versions")
    )
    duplicate_kind = when(col("versions") == 1, "copies").otherwise("conflict")
    return key_counts.filter("row_count > 1").withColumn("kind", duplicate_kind)


def audit_discount_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many other rules each valid discount rule overlaps, and whether it is dominated.

    A rule is dominated, and never applied, if a single other rule covers its entire validity period
    with an equal or lower threshold and a higher percent.
    """
    rules = (
        parse_discount_rules(Inputs(spark, source_dir)["raw_discounts"])
        .dropna()
        .filter("valid_from <= valid_to")
        .groupBy(*RULE_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    dominated = _find_dominated_rules(rules.drop("copies")).withColumn(
        "is_dominated", lit(True)
    )
    return (
        with_overlap_count(rules, "overlapping_rules")
        .join(dominated, list(RULE_COLUMNS), "left")
        .fillna({"is_dominated": False})
    )


def _find_dominated_rules(rules: DataFrame) -> DataFrame:
    """Return dominated rules. Only rules in effect on a rule's start date can dominate it."""
    rule_lookup = PeriodLookup(
        rules, [], estimate_date_range(rules, "valid_from"), RULE_BIN_DAYS
    )
    candidates = rules.selectExpr("struct(*) AS own", "valid_from AS first_day")
    is_dominated = (
        (col("valid_to") >= col("own.valid_to"))
        & (col("min_gross") <= col("own.min_gross"))
        & (col("rule_percent") > col("own.rule_percent"))
    )
    return rule_lookup.join(candidates, "first_day", "semi", is_dominated).select(
        "own.*"
    )


def audit_price_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """List products sold with no price or before their first price; the load drops these lines.

    Lost revenue is estimated using the highest price on the product's earliest price date.
    """
    inputs = Inputs(spark, source_dir)
    daily_prices = (
        parse_price_history(inputs["raw_prices"])
        .groupBy("product_id", "valid_from")
        .agg(F.max("unit_price").alias("price"))
    )
    first_prices = daily_prices.groupBy("product_id").agg(
        F.min("valid_from").alias("first_price_date"),
        min_by("price", "valid_from").alias("first_price"),
    )
    unpriced_lines = (
        Lookup(first_prices, "product_id")
        .join(
            parse_sales_lines(inputs["raw_sales"]).dropna(
                subset=["product_id", "sale_date"]
            ),
            "left",
        )
        .filter("first_price_date IS NULL OR sale_date < first_price_date")
    )
    return unpriced_lines.groupBy("product_id").agg(
        count("*").alias("unpriced_lines"),
        sum_or_zero("units").alias("units"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.min("first_price_date").alias("first_price_date"),
        (sum_or_zero("units") * F.min("first_price"))
        .cast(TOTAL_AMOUNT)
        .alias("estimated_amount"),
    )


def audit_package_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each package description's stated volume with the litres the heuristic rules assign."""
    inputs = Inputs(spark, source_dir)
    derived_columns = STANDARD_RULES.attributes()
    products = validate_products(inputs["raw_products"]).accepted.select(
        normalize_id(DIM_PRODUCT.clean("product_id")).alias("product_id"),
        trim_lower("package").alias("package"),
        *(
            derived_columns[name].alias(name)
            for name in ("capacity_litres", "container")
        ),
    )
    units_sold = (
        parse_sales_lines(inputs["raw_sales"])
        .groupBy("product_id")
        .agg(F.sum("units").alias("units"))
    )
    product_sales = (
        products.groupBy(*products.columns)
        .count()
        .join(units_sold, "product_id", "left")
    )
    packages = product_sales.groupBy("package", "capacity_litres", "container").agg(
        F.sum("count").alias("products"),
        sum_or_zero(col("units") * col("count")).alias("units"),
    )
    volume, unit = (
        regexp_extract("package", _STATED_VOLUME, group) for group in (1, 2)
    )
    stated_litres = volume.try_cast("double") / when(unit == "l", 1).otherwise(1000)
    return packages.select(
        "package",
        "products",
        "capacity_litres",
        "container",
        stated_litres.alias("stated_litres"),
        "units",
        (col("units") * col("capacity_litres")).alias("booked_litres"),
        (col("units") * stated_litres).alias("true_litres"),
    )
