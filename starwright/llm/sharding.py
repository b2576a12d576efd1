"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level every child is scored as -ln(u) / weight, where u hashes the row's key with the
child's name, and the lowest score is selected. A child is therefore selected in proportion to its
weight, and its score is independent of other children. When weights change, a row moves only into
a subtree that gained weight or out of one that lost it. Only Spark expressions are used; no Python
runs in tasks.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    get,
    lit,
    log,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from starwright.operators.ranking import with_running_sum

_LEVELS = ("region", "rack", "number")


class Shard(NamedTuple):
    """A leaf of the shard tree. Racks in different regions may have the same name."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A region/rack/shard hierarchy. A rack's or region's weight is the sum over its shards."""

    shards: Sequence[Shard]

    def __post_init__(self) -> None:
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("every shard needs a number of its own")
        weights = [shard.weight for shard in self.shards]
        if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
            raise ValueError(
                "weights must be finite and not negative, and one must be positive"
            )

    @classmethod
    def regular(cls, regions: int, racks_each: int, shards_each: int) -> "ShardTree":
        """Build a tree of equally weighted shards, numbered from 0."""
        racks = [
            (region, rack) for region in range(regions) for rack in range(racks_each)
        ]
        return cls(
            [
                Shard(
                    f"region-{region}", f"rack-{rack}", rack_idx * shards_each + shard
                )
                for rack_idx, (region, rack) in enumerate(racks)
                for shard in range(shards_each)
            ]
        )

    def grown(self, weight: float = 1.0) -> "ShardTree":
        """Return a tree with one more shard in a new region, so rows move only to the new shard.

        Adding the shard to an existing rack would also move some rows to neighbouring shards.
        """
        number = max(shard.number for shard in self.shards) + 1
        return ShardTree(
            [*self.shards, Shard(f"annex-{number}", "rack-0", number, weight)]
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key. Keys are hashed as strings; null is a valid key."""
        key_hash = xxhash64(key.cast("string"))

        def score_child(child: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(key_hash, child["name"]), 12) + 0.5
            ) / 2.0**52
            return struct(-log(uniform) / child.weight, child.place.alias("place"))

        node_idx = lit(0)
        for level in self._levels():
            schema = "array<array<struct<name: string, weight: double, place: int>>>"
            children = get(from_json(lit(json.dumps(level)), schema), node_idx)
            node_idx = array_min(transform(children, score_child)).place
        return node_idx

    def _levels(self) -> list[list[list[dict]]]:
        """List each parent's children by level, with their next-level index or shard number."""
        parents = [sorted(shard for shard in self.shards if shard.weight > 0)]
        levels = []
        for depth, field in enumerate(_LEVELS, start=1):
            level, subtrees = [], []
            for parent in parents:
                level.append([])
                for _, group in groupby(parent, attrgetter(field)):
                    shards = list(group)
                    node_idx = shards[0].number if field == "number" else len(subtrees)
                    weight = float(sum(shard.weight for shard in shards))
                    name = json.dumps(shards[0][:depth])
                    level[-1].append(
                        {"name": name, "weight": weight, "place": node_idx}
                    )
                    subtrees.append(shards)
            levels.append(level)
            parents = subtrees
        return levels


def assign_shards(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and `slot`, its zero-based row number in the shard ordered by key.

    The shard depends only on the key and the tree, so equal keys, including nulls, share a shard.
    Null keys sort first and a row hash breaks ties; duplicate rows each get their own slot.
    Existing `shard` or `slot` columns are replaced. Empty input gives empty output. Slots are
    computed over range partitions, so neither a shard nor a key has to fit in one task.
    """
    sharded_df = df.select(
        tree.shard_of(col(key)).alias("shard"),
        col(key).alias("key"),
        xxhash64(struct("*").cast("string")).alias("digest"),
        spark_partition_id().alias("origin"),
        lit(1).alias("one"),
        struct("*").alias("row"),
    )
    ranked_df = with_running_sum(
        sharded_df, "one", ["key", "digest", "origin"], ["shard"]
    )
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("position") - 1)
    )
    return ranked_df.select(row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame, tree: ShardTree, path: str, key: str = "doc_id"
) -> None:
    """Write the rows to a new folder as Parquet, partitioned by `shard`."""
    sharded_df = df.withColumn("shard", tree.shard_of(col(key)))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
