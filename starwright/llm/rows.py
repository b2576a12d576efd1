"""Helpers for filtering and deduplicating a wide table using a narrow table of row keys.

Ids may be null or duplicated, so a row is identified by its `key`: the id plus a hash of all its
values. Keys sort by id, nulls last. Only identical rows share a key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, xxhash64

from starwright.llm.hash_filter import HashFilter
from starwright.operators.lookups import Lookup
from starwright.storage.scratch import materialize_to_parquet

KEY_TYPE = "struct<anonymous: boolean, id: long, digest: long>"


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Build the `key` struct column that identifies a row."""
    return struct(
        isnull(id_column).alias("anonymous"),
        col(id_column).cast("long").alias("id"),
        xxhash64(content_column, struct("*").cast("string")).alias("digest"),
    ).alias("key")


def to_keyed_rows(df: DataFrame, key: Column) -> DataFrame:
    """Select `key` and nest the original columns in a `row` struct to avoid name collisions."""
    return df.select(key, struct("*").alias("row"))


def deduplicate_by_key(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate on `key`, shuffling `df` only if the narrow `keys` table has duplicates."""
    duplicate_key_count = keys.groupBy("key").count().filter("count > 1").count()
    return df.dropDuplicates(["key"]) if duplicate_key_count else df


def anti_join_keys(
    df: DataFrame, keys: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose `key` is not in `keys`. For `probe`, see `Lookup.join`.

    If `keys` is too large to broadcast, a fixed-size filter selects candidate matches, and only
    those are shuffled for the exact join. The rest skip the shuffle, at the cost of a second scan.
    """
    excluded_keys = Lookup(keys, "key")
    if excluded_keys.is_broadcast:
        return excluded_keys.join(df, "anti")
    key_hash = xxhash64("key")
    hash_filter = HashFilter(excluded_keys.table.select(key_hash.alias("digest")))
    probe = None if probe is None else hash_filter.screen(probe, key_hash)
    false_positives = excluded_keys.join(
        hash_filter.screen(df, key_hash), "anti", probe=probe
    )
    return hash_filter.screen(df, key_hash, "anti").unionByName(false_positives)


def with_canonical_key(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add a `first` column holding the smallest key in each row's connected component.

    `df` must have `key` and `node` columns. `components` maps each node to its `root`; a node
    missing from it forms its own component.
    """
    joined_df = Lookup(components, "node", live=True).join(df, "left")
    joined_df = materialize_to_parquet(
        joined_df.withColumn("root", coalesce("root", "node"))
    )
    min_keys = joined_df.groupBy("root").agg(
        F.min("key").alias("first"), count("*").alias("rows")
    )
    mapped_df = Lookup(min_keys.filter("rows > 1").drop("rows"), "root").join(
        joined_df, "left"
    )
    return mapped_df.withColumn("first", coalesce("first", "key")).drop("root")


def keep_canonical_rows(
    df: DataFrame, key: Column, key_mapping: DataFrame
) -> DataFrame:
    """Drop exact duplicates and rows whose `key` differs from `first` in `key_mapping`."""
    noncanonical_keys = key_mapping.filter("key != first").select("key").distinct()
    canonical_df = anti_join_keys(
        to_keyed_rows(df, key), noncanonical_keys, probe=key_mapping
    )
    return deduplicate_by_key(canonical_df, key_mapping.filter("key = first")).select(
        "row.*"
    )
