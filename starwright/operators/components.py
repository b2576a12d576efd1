"""Connected components of an undirected graph.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each iteration merges every node into its neighbour with the lowest hash, which
shrinks any graph by a constant factor, so even a long chain takes O(log n) iterations.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from starwright.operators.lookups import Lookup
from starwright.storage.scratch import releasing_scratch, materialize_to_parquet


@releasing_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` that has a neighbour in the two-column `edges`.

    Each component is identified by an arbitrary one of its nodes.
    """
    edges = edges.toDF("node", "neighbour")
    ordered_endpoints = (
        "least(node, neighbour) AS node",
        "greatest(node, neighbour) AS neighbour",
    )
    contractions: list[Lookup] = []
    for seed in count():
        # Writing to Parquet resets Spark's size estimate. With checkpoints, the estimate would be
        # multiplied at every join until computing it took longer than the job itself.
        edges = materialize_to_parquet(
            edges.filter("node != neighbour").selectExpr(*ordered_endpoints).distinct()
        )
        contraction = Lookup(_min_rank_neighbours(edges, seed), "node")
        if contraction.is_empty:
            break
        contractions.append(contraction)
        edges = _relabel_and_reverse_edges(
            _relabel_and_reverse_edges(edges, contraction), contraction
        )

    # Later contractions have fewer nodes, so composing them in reverse keeps the joins small.
    components = contractions.pop() if contractions else contraction
    for previous in reversed(contractions):
        joined_df = components.join(previous.table.toDF("origin", "node"), "left")
        component = coalesce("component", "node").alias("component")
        components = Lookup(
            joined_df.select(col("origin").alias("node"), component), "node"
        )
    return components.table


def _min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("end"))
        for endpoint in edges.columns
    ]
    candidates = edges.select(
        explode(array(*edges.columns)).alias("node"),
        least(*hashed_endpoints).alias("first"),
    )
    return candidates.groupBy("node").agg(F.min("first")["end"].alias("component"))


def _relabel_and_reverse_edges(edges: DataFrame, contraction: Lookup) -> DataFrame:
    """Relabel each edge's first endpoint and reverse the edge. Apply twice to relabel both."""
    return (
        contraction.join(edges)
        .select("neighbour", "component")
        .toDF("node", "neighbour")
    )
