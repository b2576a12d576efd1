"""Cluster candidate groups into connected components without materializing all pairs.

Each group, regardless of size, is split into tiles of bounded weight. A task compares two tiles at
a time and returns only a spanning forest of the matches: at most one edge per node.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, least, lit, when, xxhash64

from starwright.llm.tasks import map_partitions, ship_library
from starwright.operators.components import connected_components
from starwright.operators.lookups import Lookup
from starwright.storage.scratch import releasing_scratch, materialize_to_parquet

# Returns the pairs of similar rows in a table as two arrays of row indices.
PairFinder = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def assign_comparison_blocks(members: DataFrame, tile_weight: int) -> DataFrame:
    """Assign each `node` to comparison blocks (`meeting`) that cover the pairs in its `group`.

    Each member has a `weight`, and a block's total weight is about two tiles. Members marked
    `settled` are known to belong together and need not be compared with each other, so a huge group
    of duplicates with a few outliers takes linear work.
    """
    weight = least("weight", lit(tile_weight)) / tile_weight
    tile_counts = members.groupBy("group").agg(
        ceil(F.sum(when(~col("settled"), weight).otherwise(0))).alias("open"),
        ceil(F.sum(when(col("settled"), weight).otherwise(0))).alias("closed"),
    )
    tiled = Lookup(tile_counts.filter("open > 0"), "group").join(members)
    tiled = tiled.selectExpr(
        "group",
        "node",
        "if(settled, open + pmod(xxhash64(node), closed), pmod(xxhash64(node), open)) AS tile",
        "explode(sequence(0, if(settled, open, greatest(open + closed, 2)) - 1)) AS other",
    )
    block_id = xxhash64("group", least("tile", "other"), greatest("tile", "other"))
    return tiled.filter("tile != other").select(block_id.alias("meeting"), "node")


def link_similar_pairs(
    block_members: DataFrame, find_similar_pairs: PairFinder
) -> DataFrame:
    """Return spanning forest edges (`node`, `root`) for similar pairs in each block (`meeting`)."""

    def build_spanning_forest(members: pa.Table) -> pa.Table:
        ids = members["node"].to_numpy()
        left, right = find_similar_pairs(members)
        nodes, roots = find_component_roots(ids[left], ids[right])
        return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})

    ship_library(block_members.sparkSession)
    return block_members.groupBy("meeting").applyInArrow(
        build_spanning_forest, "node long, root long"
    )


@releasing_scratch
def linked_classes(links: DataFrame, task_links: int = 500_000) -> DataFrame:
    """Map each `node` in the edge list `links` to the `root` of its connected component.

    Triggers a count of the edges. Up to `task_links` edges (8 MB by default) are processed in a
    single task. Larger graphs use distributed contraction, which produces the same components.
    """

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        endpoints = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if endpoints:
            yield find_component_roots(*np.hstack(endpoints))

    links = materialize_to_parquet(links)
    if links.count() <= task_links:
        return map_partitions(
            links.coalesce(1), find_local_components, "node long, root long"
        )
    return connected_components(links).toDF("node", "root")


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return nodes, nodes[root]
