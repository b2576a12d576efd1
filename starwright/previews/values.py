"""Previews of how raw column values are parsed and normalized.

Each preview lists a column's distinct raw values with their `row_count` and derived values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, concat_ws, count, explode, when

from starwright.functions.dates import read_any_day, read_serial_day
from starwright.functions.numbers import is_numeric
from starwright.functions.rules import like_any
from starwright.functions.text import initial, trim_lower
from starwright.model.calendar import date_attributes, with_holiday_flag
from starwright.model.products import STANDARD_RULES
from starwright.model.typed import COLUMN_PARSERS, parse_billed_lines, parse_column
from starwright.operators.stacking import union_all
from starwright.sources.tables import Inputs


def count_values(df: DataFrame, column: str, **derived_columns: Column) -> DataFrame:
    """Return each distinct value of `column` with its `row_count` and the given derived columns."""
    return (
        df.groupBy(column)
        .agg(count("*").alias("row_count"))
        .withColumns(derived_columns)
    )


def _preview_product_rule(
    spark: SparkSession, source_dir: str, column: str, attribute: str
) -> DataFrame:
    derived_columns = {attribute: STANDARD_RULES.attributes()[attribute]}
    return count_values(
        Inputs(spark, source_dir)["raw_products"], column, **derived_columns
    )


def _preview_parsed_column(
    spark: SparkSession, source_dir: str, table: str, column: str
) -> DataFrame:
    return count_values(
        Inputs(spark, source_dir)[table], column, read_as=parse_column(table, column)
    )


def _preview_sale_dates(
    spark: SparkSession, source_dir: str, *attributes: str
) -> DataFrame:
    date_columns = date_attributes("sale_date")
    lines = parse_billed_lines(Inputs(spark, source_dir)["raw_sales"])
    return count_values(
        lines, "sale_date", **{name: date_columns[name] for name in attributes}
    )


def _date_cells(inputs: Inputs) -> DataFrame:
    employee_dates = inputs["raw_employees"].select(
        explode(array("hire_date", "birth_date"))
    )
    return inputs["raw_holidays"].select("serial").union(employee_dates).toDF("cell")


def product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the category assigned to each product description."""
    return _preview_product_rule(spark, source_dir, "detail", "category")


def matching_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """List all categories whose keywords match each description, to show where rule order matters."""
    matches = [
        when(like_any("detail", patterns), category)
        for category, patterns in STANDARD_RULES.categories.items()
    ]
    return count_values(
        Inputs(spark, source_dir)["raw_products"],
        "detail",
        categories=concat_ws(",", *matches),
    )


def diet_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview whether each product description is classified as a diet drink."""
    return _preview_product_rule(spark, source_dir, "detail", "is_diet")


def package_presentations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the standardized name for each package description."""
    return _preview_product_rule(spark, source_dir, "package", "presentation")


def package_containers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the container type (bottle, can or neither) for each package description."""
    return _preview_product_rule(spark, source_dir, "package", "container")


def package_capacities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the capacity in litres inferred from each package description."""
    return _preview_product_rule(spark, source_dir, "package", "capacity_litres")


def city_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview each spelling of a retail customer's city with its trimmed, lowercase form."""
    return count_values(
        Inputs(spark, source_dir)["raw_retail"], "city", read_as=trim_lower("city")
    )


def gender_initials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the initial stored for each free-text gender value."""
    return count_values(
        Inputs(spark, source_dir)["raw_employees"], "gender", read_as=initial("gender")
    )


def parsed_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview each quantity, price and percent as an integer and as decimals of scale 4 and 2."""
    inputs = Inputs(spark, source_dir)
    sources = {
        "raw_sales": "quantity",
        "raw_prices": "price",
        "raw_discounts": "percent",
    }
    raw_values = union_all(
        inputs[table].select(column).toDF("cell") for table, column in sources.items()
    )
    parsed = {
        f"as_{column}": COLUMN_PARSERS[table][column]("cell")
        for table, column in sources.items()
    }
    return count_values(raw_values, "cell", **parsed)


def parsed_price_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the date parsed from each ISO timestamp in the price list."""
    return _preview_parsed_column(spark, source_dir, "raw_prices", "effective_time")


def parsed_stock_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the date parsed from each stock timestamp, which uses a dotted a.m./p.m. marker."""
    return _preview_parsed_column(spark, source_dir, "raw_stock", "stock_time")


def parsed_hire_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview how each month-first hire date is parsed."""
    return _preview_parsed_column(spark, source_dir, "raw_employees", "hire_date")


def parsed_birth_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview how each customer birth date is parsed from any of the three supported formats."""
    return count_values(
        Inputs(spark, source_dir)["raw_retail"],
        "birth_date",
        read_as=read_any_day("birth_date"),
    )


def numeric_date_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag date cells in the holiday and employee sheets that are numeric, not headers or text."""
    return count_values(
        _date_cells(Inputs(spark, source_dir)), "cell", is_numeric=is_numeric("cell")
    )


def parsed_serial_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview each date cell in the holiday and employee sheets parsed as a serial date.

    The load parses holidays this way, but loses employee dates that arrive as serial numbers.
    """
    return count_values(
        _date_cells(Inputs(spark, source_dir)), "cell", read_as=read_serial_day("cell")
    )


def sale_day_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the date key for each sale date."""
    return _preview_sale_dates(spark, source_dir, "date_key")


def sale_day_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the year, quarter, month, day and weekday number (Sunday is 1) of each sale date."""
    return _preview_sale_dates(
        spark, source_dir, "year", "quarter", "month", "day", "weekday"
    )


def sale_day_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the month and weekday names of each sale date."""
    return _preview_sale_dates(spark, source_dir, "month_name", "weekday_name")


def weekend_sale_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag sale dates that fall on a weekend."""
    return _preview_sale_dates(spark, source_dir, "is_weekend")


def holiday_sale_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag sale dates that are holidays."""
    return with_holiday_flag(
        _preview_sale_dates(spark, source_dir),
        "sale_date",
        Inputs(spark, source_dir)["raw_holidays"],
    )
