"""Top-k rows, running sums and ranks over groups of any size, up to a whole table.

A plain window processes each group in a single task. Here groups are range-partitioned and the
window runs per partition. Only the partition totals are combined, to compute each one's offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, spark_partition_id

from starwright.storage.scratch import checkpoint


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str,
) -> DataFrame:
    """Return the top `k` rows per group, with their 1-based row number in the `rank` column.

    Spark applies the per-group limit within each task before the shuffle, so skewed groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= k)


def with_running_sum(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the `running_sum` and `group_sum` of `value_col`, and the row number as `position`.

    The grouping columns `by` must not be null. `order_by` should leave no ties.
    """
    repartitioned_df = df.repartitionByRange(*by, *order_by)
    checkpointed_df = checkpoint(
        repartitioned_df.withColumn("_block", spark_partition_id())
    )
    partition_keys = [*by, "_block"]

    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        checkpointed_df.groupBy(*partition_keys)
        .agg(F.sum(value_col).alias("_sum"), count("*").alias("_rows"))
        .select(
            *partition_keys,
            coalesce(F.sum("_sum").over(preceding_window), lit(0)).alias("running_sum"),
            coalesce(F.sum("_rows").over(preceding_window), lit(0)).alias("position"),
            F.sum("_sum").over(group_window).alias("group_sum"),
        )
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        checkpointed_df.join(offsets_df, partition_keys)
        .withColumn(
            "running_sum", col("running_sum") + F.sum(value_col).over(running_window)
        )
        .withColumn("position", col("position") + F.row_number().over(running_window))
        .drop("_block")
    )


def rank_distinct_values(
    df: DataFrame, value_col: str, by: Sequence[str] = (), descending: bool = False
) -> DataFrame:
    """Return each group's distinct values with their 0-based rank (`rows_before`) and `group_rows`.

    Ties are aggregated first, so even a heavily skewed value is ranked as a single row.
    """
    counts_df = df.groupBy(*by, value_col).agg(count("*").alias("_ties"))
    ranked_df = with_running_sum(
        counts_df, "_ties", [desc(value_col) if descending else value_col], by
    )
    rows_before = col("running_sum") - col("_ties")
    return ranked_df.select(
        *by,
        value_col,
        rows_before.alias("rows_before"),
        col("group_sum").alias("group_rows"),
    )
