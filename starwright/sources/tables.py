"""Input tables and their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starwright.storage.store import Store

# Staging table columns. All are nullable strings, so no source value is lost during ingestion.
RAW_COLUMNS = {
    "raw_sales": (
        "invoice_id",
        "sale_time",
        "customer_id",
        "employee_id",
        "product_id",
        "quantity",
        "region",
    ),
    "raw_prices": ("product_id", "effective_time", "price"),
    "raw_discounts": ("valid_from", "valid_to", "min_gross", "percent"),
    "raw_stock": ("stock_time", "product_id", "variation"),
    "raw_products": ("product_id", "detail", "package"),
    "raw_retail": (
        "customer_id",
        "full_name",
        "birth_date",
        "city",
        "state",
        "postal_code",
    ),
    "raw_wholesale": ("customer_id", "company_name", "city", "state", "postal_code"),
    "raw_employees": (
        "employee_id",
        "full_name",
        "gender",
        "category",
        "hire_date",
        "birth_date",
        "education_level",
    ),
    "raw_geography": ("city", "state", "postal_code", "region"),
    "raw_holidays": ("serial", "name"),
}


def build_string_schema(columns: Sequence[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{column} string" for column in columns)


SCHEMAS = {
    **{name: build_string_schema(columns) for name, columns in RAW_COLUMNS.items()},
    "billing_extract": (
        "row_id bigint, source_db string, extracted_at timestamp_ntz, invoice_id string, "
        "sale_time timestamp_ntz, customer_id string, employee_id string, product_id string, "
        "quantity int, region string"
    ),
    "inbound_files": (
        "file_name string, feed string, delivered_at timestamp_ntz, charset string, content binary"
    ),
}


class Inputs:
    """Access to input tables by name, e.g. `Inputs(spark, location)["raw_sales"]`.

    The location is either a directory with one `<name>.parquet` per table or a staging store.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._store = Store(spark, location)
        self.location = self._store.location

    def __contains__(self, name: str) -> bool:
        return name in self._store or (self._store.folder / f"{name}.parquet").exists()

    def or_empty(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame with its schema if it does not exist."""
        if name in self:
            return self[name]
        return self.spark.createDataFrame([], SCHEMAS[name]).limit(0)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._store:
            return self._store.read(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.location}/{name}.parquet"
        )
