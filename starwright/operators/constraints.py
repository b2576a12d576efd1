"""Checks for primary key, foreign key and NOT NULL constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count_distinct,
    count_if,
    expr,
    get,
    isnull,
    length,
    lit,
    posexplode,
    shiftright,
    when,
)

from starwright.functions.numbers import sum_or_zero
from starwright.operators.members import UNKNOWN_KEY
from starwright.operators.stacking import union_all, pad_with_labels
from starwright.storage.spec import TableSpec

_ROW_CHECK_METRICS = ("incomplete_rows", "overwide_rows", "unknown_rows")


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their `row_count`."""
    return (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return distinct child rows with no matching parent key, with their `row_count`.

    Null keys are not treated as orphans. Child rows are aggregated before the join to avoid skew
    from hot keys.
    """
    non_null_df = child_df.dropna(subset=list(on))
    child_counts = non_null_df.groupBy(*child_df.columns).agg(
        F.count("*").alias("row_count")
    )
    return child_counts.join(parent_df.select(*on).distinct(), list(on), "anti")


def measure_constraints(
    tables: Mapping[TableSpec, DataFrame], parents: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Return one row of constraint metrics per table.

    `distinct_keys` counts distinct primary keys, `incomplete_rows` the rows with a null in a
    required column, `overwide_rows` those with text exceeding its declared width, and
    `unknown_rows` those that are or reference an unknown member. `orphan_rows` counts a row once
    for each foreign key missing from its table in `parents`. Each table is scanned once.

    Distinct keys are counted with one bitmap per bucket of 64 keys. Stored keys are sequential, so
    this shuffles 1/64 as many rows as a distinct count. Similarly, a foreign key within its
    parent's contiguous key range is known to exist, so only the remaining keys are looked up.
    """
    key_ranges = _find_contiguous_key_ranges(_parent_keys(parents)) if parents else {}
    entries = union_all(
        _entries(spec, table, key_ranges) for spec, table in tables.items()
    )
    grouped_df = entries.groupBy("table_name", "parent", "value").agg(
        F.count("*").alias("row_count"),
        bit_count(bit_or(expr("shiftleft(1L, int(key & 63))"))).alias("distinct_keys"),
        *(count_if(name).alias(name) for name in _ROW_CHECK_METRICS),
    )
    is_orphan = expr("parent IS NOT NULL AND value IS NOT NULL")
    if parents:
        parent_keys = (
            _parent_keys(parents).distinct().withColumn("is_present", lit(True))
        )
        grouped_df = grouped_df.join(parent_keys, ["parent", "value"], "left")
        is_orphan &= isnull("is_present")

    table_metrics = ("row_count", "distinct_keys", *_ROW_CHECK_METRICS)
    return (
        pad_with_labels(grouped_df, "table_name", (spec.name for spec in tables))
        .groupBy("table_name")
        .agg(
            *(
                sum_or_zero(when(isnull("parent"), col(name))).alias(name)
                for name in table_metrics
            ),
            sum_or_zero(when(is_orphan, col("row_count"))).alias("orphan_rows"),
        )
    )


def _parent_keys(parents: Mapping[TableSpec, DataFrame]) -> DataFrame:
    return union_all(
        table.select(lit(spec.name).alias("parent"), _as_key(spec.key).alias("value"))
        for spec, table in parents.items()
    )


def _find_contiguous_key_ranges(parent_keys: DataFrame) -> dict[str, tuple[int, int]]:
    """Return the min and max positive key of each parent whose positive keys have no gaps."""
    positive_keys = parent_keys.filter("value > 0").groupBy("parent")
    key_stats = positive_keys.agg(
        F.min("value"), F.max("value"), count_distinct("value")
    ).collect()
    return {
        parent: (low, high)
        for parent, low, high, count in key_stats
        if count == high - low + 1
    }


def _entries(
    spec: TableSpec, table: DataFrame, key_ranges: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Explode each row into a `value` for its key bucket and each foreign key outside `key_ranges`."""
    primary_key = _as_key(spec.key)
    foreign_keys = [_as_key(field.name) for field in spec.foreign_keys]
    unverified_keys = [
        (
            when(~foreign_key.between(*key_ranges[field.parent]), foreign_key)
            if field.parent in key_ranges
            else foreign_key
        )
        for field, foreign_key in zip(spec.foreign_keys, foreign_keys, strict=True)
    ]
    null_checks = [col(field.name).isNull() for field in spec.fields if field.required]
    width_checks = [length(name) > width for name, width in spec.widths.items()]
    flagged_df = table.select(
        primary_key.alias("key"),
        reduce(or_, null_checks).alias("incomplete_rows"),
        reduce(or_, width_checks, lit(False)).alias("overwide_rows"),
        lit(UNKNOWN_KEY).isin(primary_key, *foreign_keys).alias("unknown_rows"),
        array(shiftright(primary_key, 6), *unverified_keys).alias("values"),
    )
    entries = flagged_df.select(
        "key", *_ROW_CHECK_METRICS, posexplode("values").alias("place", "value")
    )
    entries = entries.filter("place = 0 OR value IS NOT NULL")
    parent_names = lit([None, *(field.parent for field in spec.foreign_keys)]).cast(
        "array<string>"
    )
    return entries.withColumns(
        {"table_name": lit(spec.name), "parent": get(parent_names, "place")}
    )


def _as_key(column: str) -> Column:
    return col(column).cast("bigint")
