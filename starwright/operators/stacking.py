"""Helpers for unioning DataFrames and building labelled aggregates."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs_by_label: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `union_all`, adding a leading column that labels each row's source DataFrame."""
    return union_all(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def aggregate_by_label(
    df: DataFrame, label_col: str, aggregates: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute one row of aggregates per label in a single pass, even if the input is empty."""
    summaries = [
        struct(lit(label).alias(label_col), *exprs)
        for label, exprs in aggregates.items()
    ]
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def pad_with_labels(df: DataFrame, label_col: str, labels: Iterable[str]) -> DataFrame:
    """Add a null-filled row per label, so that every label appears when grouping by `label_col`."""
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    return union_all(
        [df, single_row_df.select(explode(lit(list(labels))).alias(label_col))]
    )
