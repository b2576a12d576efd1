"""Cubes over a few low-cardinality attributes, with an exact distinct count in every subtotal.

Distinct counts are not additive across cells, so a plain cube shuffles every row once per grouping
set. Here each entity's cells are collected once, and within a subtotal the entity is counted only
in its first cell. The attributes in which a cell differs from the entity's earlier cells determine
the subtotals where it comes first. This makes the distinct count additive.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    inline,
    struct,
    when,
)

# The 2^5 combinations of differing attributes are stored in a single bitmask.
_MAX_ATTRIBUTES = 5


def cube_with_distinct(
    df: DataFrame, attributes: Sequence[str], sum_cols: Sequence[str], entity_col: str
) -> DataFrame:
    """Cube over `attributes`, summing `sum_cols` and counting distinct `entity_col` as `entities`.

    `rolled_up` is a bitmask of the rolled-up attributes, with the last attribute as the lowest bit.
    Rows are pre-aggregated to one per entity and cell before `collect_list`, bounding the list size.
    """
    if len(attributes) > _MAX_ATTRIBUTES:
        raise ValueError(f"a cube takes at most {_MAX_ATTRIBUTES} attributes")
    attribute_bits = {
        name: 1 << position for position, name in enumerate(reversed(attributes))
    }
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    cells_df = (
        df.groupBy(entity_col, *attributes)
        .agg(*sum_exprs)
        .groupBy(entity_col)
        .agg(collect_list(struct(*attributes, *sum_cols)).alias("cells"))
        .select(inline(_with_difference_masks("cells", attribute_bits)))
        .select("cell.*", "differences")
        .groupBy(*attributes, "differences")
        .agg(*sum_exprs, count("*").alias("entities"))
    )
    is_first_cell = col("differences").bitwiseAND(col("hidden")) == 0
    grouping_cols = {
        name: expr(f"IF(rolled_up & {bit} = 0, {name}, NULL)")
        for name, bit in attribute_bits.items()
    }
    return (
        cells_df.select("*", inline(_rollup_masks(len(attributes))))
        .withColumns(grouping_cols)
        .groupBy("rolled_up", *attributes)
        .agg(*sum_exprs, F.sum(when(is_first_cell, col("entities"))).alias("entities"))
    )


def _with_difference_masks(cells_col: str, attribute_bits: Mapping[str, int]) -> Column:
    """Pair each `cell` with a `differences` bitmask comparing it to the preceding cells.

    Bit d is set if an earlier cell differs in exactly the attributes whose bits make up d.
    """
    diff_mask_sql = " + ".join(
        f"IF(cell.{name} <=> other.{name}, 0, {attribute_bits[name]})"
        for name in attribute_bits
    )
    preceding_sql = f"slice({cells_col}, 1, position)"
    differences_sql = f"aggregate({preceding_sql}, 0L, (seen, other) -> seen | shiftleft(1L, {diff_mask_sql}))"
    return expr(
        f"transform({cells_col}, (cell, position) -> struct(cell, {differences_sql} AS differences))"
    )


def _rollup_masks(attribute_count: int) -> Column:
    """Return each grouping ID (`rolled_up`) with a bitmask of the differences it ignores (`hidden`)."""
    masks = range(1 << attribute_count)
    hidden_masks = {
        grouping_id: sum(1 << mask for mask in masks if mask & grouping_id == mask)
        for grouping_id in masks
    }
    return array(
        *(
            expr(f"struct({grouping_id} AS rolled_up, {mask}L AS hidden)")
            for grouping_id, mask in hidden_masks.items()
        )
    )
