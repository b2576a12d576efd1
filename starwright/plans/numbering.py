"""Sequential surrogate keys for staged sales lines, which have no natural key."""

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.keys import with_ordered_key
from starwright.sources.tables import Inputs

# Sort order for key assignment. Includes every column so that the result is deterministic.
_LINE_ORDER = (
    "invoice_id",
    "product_id",
    "sale_time",
    "customer_id",
    "employee_id",
    "quantity",
    "region",
)


def assign_line_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the staged sales with a dense `line_key` that is independent of input partitioning."""
    lines = Inputs(spark, source_dir)["raw_sales"]
    num_tasks = max(lines.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    return with_ordered_key(lines, "line_key", _LINE_ORDER, tasks=num_tasks)
