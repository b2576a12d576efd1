"""Dense surrogate keys for tables of any size.

A row's key is its index within its file or partition, plus the row count of all preceding ones.
Only the per-file or per-partition counts are processed in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split_part,
)

from starwright.storage.scratch import materialize_to_parquet

# A file's name and offset take about 100 bytes.
_MAX_BROADCAST_FILES = 1_000_000


def number_stored_rows(
    stored_df: DataFrame, key_column: str, after: int = 0
) -> DataFrame:
    """Assign sequential keys from `after` + 1 to the rows of one Parquet write, in write order.

    `stored_df` must read whole files, so it may only be filtered on partition columns. The files
    are immutable, so a retried task assigns the same keys.
    """
    indexed_df = stored_df.select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )
    # Spark names files part-<task>-<job>-c<per-task file counter>; the numbers vary in length.
    task_id = split_part("_file", lit("-"), lit(2)).try_cast("int")
    write_order = Window.orderBy(task_id, length("_file"), "_file")
    row_offset = F.sum("count").over(write_order) - col("count")
    offsets = (
        indexed_df.groupBy("_file").count().select("_file", row_offset.alias("_offset"))
    )
    if len(stored_df._jdf.inputFiles()) <= _MAX_BROADCAST_FILES:
        offsets = broadcast(offsets)
    surrogate_key = col("_offset") + col("_row") + after + 1
    return indexed_df.join(offsets, "_file").select(
        surrogate_key.alias(key_column), *stored_df.columns
    )


def number_cached_rows(
    cached_df: DataFrame, key_column: str, after: int = 0
) -> DataFrame:
    """Assign keys from `after` + 1, in arbitrary order, to a persisted DataFrame or a subset of it.

    Persisting fixes the partitioning. A lost partition is recomputed with the same rows, possibly
    in a different order, so write the result without a shuffle. Each task then commits its own
    key range either completely or not at all.
    """
    partition_id = spark_partition_id().alias("_part")
    row_offset = F.sum("count").over(Window.orderBy("_part")) - col("count")
    counts = cached_df.select(partition_id).groupBy("_part").count()
    offsets = broadcast(counts.select("_part", row_offset.alias("_offset")))
    # The low 33 bits of this id are the row's index within its partition.
    row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1).alias("_row")
    surrogate_key = col("_offset") + col("_row") + after + 1
    indexed_df = cached_df.select("*", partition_id, row_index).join(offsets, "_part")
    return indexed_df.select(surrogate_key.alias(key_column), *cached_df.columns)


def with_ordered_key(
    df: DataFrame,
    key_column: str,
    order_by: Sequence[str],
    after: int = 0,
    tasks: int | None = None,
) -> DataFrame:
    """Assign sequential keys from `after` + 1 in ascending `order_by` order, nulls first.

    The result is deterministic if `order_by` includes every column. Ties are broken by input
    partition, which lets range partitioning split a large group of equal rows. Set `tasks` when
    such skew is expected: otherwise Spark sizes partitions by compressed bytes and would coalesce
    the highly compressible duplicates back together.
    """
    partition_columns = [*order_by, "_origin"]
    repartition_args = [tasks, *partition_columns] if tasks else partition_columns
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*repartition_args)
        .sortWithinPartitions(*order_by)
    )
    return number_stored_rows(
        materialize_to_parquet(sorted_df.drop("_origin")), key_column, after
    )


def get_max_key(table: DataFrame, key_column: str) -> int:
    """Return the highest assigned key, or 0 if there is none."""
    return table.agg(greatest(F.max(key_column), lit(0))).first()[0]
