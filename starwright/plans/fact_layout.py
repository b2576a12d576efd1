"""Surrogate key assignment and partition layout for fact tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starwright.model.schema import FACT_INVENTORY, FACT_SALES
from starwright.operators.keys import number_cached_rows
from starwright.operators.members import UNKNOWN_KEY
from starwright.operators.screening import ValidationResult
from starwright.storage.spec import TableSpec

# Facts are partitioned by year, which reports filter on and reloads overwrite. Sales for unlisted
# customers have their own partitions, so rekeying them later rewrites no other data.
INVENTORY_PARTITIONS = ("partition_year",)
SALES_PARTITIONS = ("partition_year", "partition_customer")


@contextmanager
def numbered(
    candidates: DataFrame, spec: TableSpec, after: int = 0
) -> Iterator[ValidationResult]:
    """Cache candidate fact rows; assign keys from `after` + 1 to those with no rejection `reason`."""
    year = (col("date_key") / 10000).cast("int")
    cached_df = candidates.withColumn("partition_year", year).persist()
    try:
        accepted_df = number_cached_rows(
            cached_df.filter("reason IS NULL"), spec.key, after
        )
        yield ValidationResult(accepted_df, cached_df.filter("reason IS NOT NULL"))
    finally:
        cached_df.unpersist()


def prepare_sales_for_storage(df: DataFrame) -> DataFrame:
    """Conform keyed sales rows to the fact schema, including the storage-only columns."""
    customer_partition = when(col("customer_key") == UNKNOWN_KEY, "unlisted").otherwise(
        "listed"
    )
    sales_df = df.withColumn("partition_customer", customer_partition)
    return FACT_SALES.conform(sales_df, "unlisted_customer_id", *SALES_PARTITIONS)


def prepare_inventory_for_storage(df: DataFrame) -> DataFrame:
    """Conform keyed inventory rows to the fact schema, including the partition column."""
    return FACT_INVENTORY.conform(df, *INVENTORY_PARTITIONS)
