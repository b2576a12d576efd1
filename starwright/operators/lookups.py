"""Skew-aware joins between a large table and a smaller lookup table.

The lookup table's size is estimated first. If it fits the broadcast limit, the large table is not
shuffled. Otherwise a shuffle join is used, with each hot key salted in proportion to its frequency.
"""

import re
from collections.abc import Callable, Sequence
from copy import copy
from functools import cached_property, partial, reduce
from math import inf
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from starwright.session import get_shuffle_partitions
from starwright.storage.scratch import checkpoint, checkpoint_with_metrics

# Spark's default is much lower, but it applies to an estimate based on compressed file sizes.
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

# Maximum lookup table bytes per task for a shuffle hash join instead of a sort-merge join.
_HASHED_BYTES = 16 * 1024 * 1024

# Sample fraction for hot key detection, and the minimum count needed to rule out sampling noise.
PROBE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 10

# Salt buckets are smaller than partitions, so two hashing to the same partition cause little skew.
_SALTS_PER_PARTITION = 4
_NOT_HOT = -1
_UNHASHABLE_TYPES = r"\b(?:double|float|map|variant)\b"
_NON_COMPARABLE_TYPES = r"\b(?:map|variant)\b(?!:)"

# Ranking keys needs a larger sample than hot key detection, since most have only a few dozen rows.
_RANKING_FRACTION = 0.1
# Similarly ranked keys are hashed into this many buckets, so that a subset can fit the broadcast.
_BUCKETS_PER_LEVEL = 16
# Minimum fraction of rows that must avoid the shuffle to justify a second scan.
_MIN_SHUFFLE_SAVINGS = 0.25

_ARRAYS_BY_ELEMENT_BYTES = {
    4: r"array<(?:int|float|date)>",
    8: r"array<(?:bigint|double|decimal\((?:\d|1[0-8]),\d+\))>",
}


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes (-1 if disabled), or the default if unset."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    if threshold is None:
        return DEFAULT_BROADCAST_LIMIT
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


class Probe:
    """A lazy sample of a large table, shared across its joins for hot key detection.

    `sample_fn` returns `PROBE_FRACTION` of the rows. It is called once, and only if a join shuffles.
    `larger_sample_fn` returns a larger sample for ranking keys; if omitted, the small one is used.
    """

    def __init__(
        self,
        sample_fn: Callable[[], DataFrame],
        larger_sample_fn: Callable[[], DataFrame] | None = None,
    ) -> None:
        self._draw = sample_fn
        self._draw_more = larger_sample_fn

    @classmethod
    def of(cls, rows: DataFrame) -> "Probe":
        """Create a probe that samples `rows` in a separate scan."""
        return cls(
            lambda: checkpoint(_sample(rows)),
            lambda: rows.sample(_RANKING_FRACTION, seed=0),
        )

    @cached_property
    def sample(self) -> DataFrame:
        """The sampled rows."""
        return self._draw()

    def larger_sample(self) -> DataFrame:
        """Return the sample for ranking keys. It is not materialized, so column pruning applies."""
        return self.sample if self._draw_more is None else self._draw_more()

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Probe":
        """Return a probe with the row-wise transformation `func` applied to both samples."""
        return Probe(lambda: func(self.sample), lambda: func(self.larger_sample()))


class Lookup:
    """A lookup table with join keys `on`, using a broadcast or salted join depending on its size.

    The table is computed, sized and checkpointed in one pass. With `live`, it is re-read for every
    join instead. Use that for plain scans and for views, which must not snapshot their sources.
    """

    def __init__(self, table: DataFrame, *on: str, live: bool = False) -> None:
        metric_exprs = count("*"), F.sum(_estimate_row_bytes(table.schema))
        if live:
            self.table = table
            metrics = table.agg(*metric_exprs).first()
        else:
            self.table, metrics = checkpoint_with_metrics(table, *metric_exprs)
        self.on = on
        self.row_count, size_bytes = metrics
        self.is_empty = self.row_count == 0
        self._size = size_bytes or 0
        self.is_broadcast = self._size <= get_broadcast_limit(table.sparkSession)

    def join(
        self,
        rows: DataFrame,
        how: str = "inner",
        condition: Column | None = None,
        probe: DataFrame | Probe | None = None,
    ) -> DataFrame:
        """Join `rows` (left side) to the table with an 'inner', 'left', 'semi' or 'anti' join.

        Null keys never match and duplicate keys fan out. `condition` is an additional join
        predicate. Hot key detection, when needed, uses `probe`, which should have roughly the same
        key distribution as `rows` but be cheaper to compute. Streaming inputs require a probe.
        """
        if self.is_broadcast:
            return _join(rows, broadcast(self.table), self.on, how, condition)
        if how == "inner" or (how == "left" and condition is None):
            return self._shuffled(rows, how, condition, probe)
        if self._hot_in_table is None or not _can_be_pooled(rows):
            return self._shuffled(rows, how, condition, probe, split_table=False)

        # A single salt bucket cannot prove that a row is unmatched, so combine matches from all.
        rows = checkpoint(rows)
        row_struct = struct("*").alias("_row")
        matched_df = (
            self._shuffled(rows, "semi", condition, probe).select(row_struct).distinct()
        )
        filtered_df = Lookup(matched_df, "_row").join(
            rows.select(row_struct), "semi" if how == "semi" else "anti"
        )
        if how != "left":
            return filtered_df.select("_row.*")
        inner_df = self._shuffled(rows, "inner", condition, probe)
        return inner_df.unionByName(
            filtered_df.select("_row.*"), allowMissingColumns=True
        )

    def _shuffled(
        self,
        rows: DataFrame,
        how: str,
        condition: Column | None,
        probe: DataFrame | Probe | None,
        split_table: bool = True,
    ) -> DataFrame:
        table, join_keys = self.table, list(self.on)
        if (
            hot_keys_df := find_hot_keys(rows if probe is None else probe, self.on)
        ) is not None:
            rows, table = _slice(rows, table, self.on, hot_keys_df, "_slice")
            join_keys.append("_slice")
        if not split_table or self._hot_in_table is None:
            return _join(
                rows, table.hint(self._strategy), join_keys, how, condition
            ).drop("_slice")

        # For keys that are hot in the lookup table, salt the table and replicate the left side.
        # These keys always match, so a replica in an empty salt bucket is not an unmatched row.
        table, rows = _slice(table, rows, self.on, self._hot_in_table, "_part")
        flagged_df = table.withColumn("_matched", lit(True)).hint("merge")
        joined_df = _join(rows, flagged_df, [*join_keys, "_part"], how, condition)
        if how == "left":
            joined_df = joined_df.filter(f"_matched OR _part = {_NOT_HOT}")
        return joined_df.drop("_slice", "_part", "_matched")

    @cached_property
    def _hot_in_table(self) -> DataFrame | None:
        if self.row_count * PROBE_FRACTION < _MIN_SAMPLE_COUNT:
            return None
        return find_hot_keys(self.table.dropna(subset=self.on), self.on)

    @cached_property
    def _strategy(self) -> str:
        """The join hint. A shuffle hash join avoids sorting the large side, but cannot spill."""
        bytes_per_task = self._size / get_shuffle_partitions(self.table.sparkSession)
        is_balanced = self._size <= _HASHED_BYTES or self._hot_in_table is None
        return (
            "shuffle_hash"
            if bytes_per_task <= _HASHED_BYTES and is_balanced
            else "merge"
        )


class GrowingLookup(Lookup):
    """A lookup table that grows with the left side, such as invoices joined to invoice lines.

    Broadcasting would send data proportional to the large table through the driver to every
    executor, so it is only used while the table also fits the per-task hash join limit.
    """

    def __init__(self, table: DataFrame, *on: str, live: bool = False) -> None:
        super().__init__(table, *on, live=live)
        self.is_broadcast &= self._size <= _HASHED_BYTES


class PartialBroadcastLookup(Lookup):
    """A lookup that broadcasts its most frequently joined keys when the full table is too large.

    Only rows with the remaining keys are shuffled, so exceeding the limit does not suddenly cause a
    full shuffle. The left side is then read twice and must be deterministic.
    """

    def join(
        self,
        rows: DataFrame,
        how: str = "inner",
        condition: Column | None = None,
        probe: DataFrame | Probe | None = None,
    ) -> DataFrame:
        """See `Lookup.join`."""
        if (
            self.is_broadcast
            or rows.isStreaming
            or get_broadcast_limit(rows.sparkSession) <= 0
        ):
            return super().join(rows, how, condition, probe)
        if not isinstance(probe, Probe):
            probe = Probe.of((rows if probe is None else probe).select(*self.on))
        if (broadcast_keys_df := self._busiest_keys(probe.larger_sample())) is None:
            return super().join(rows, how, condition, probe)

        keep_frequent, drop_frequent = (
            partial(
                _join,
                table=broadcast(broadcast_keys_df),
                on=self.on,
                how=join_type,
                condition=None,
            )
            for join_type in ("semi", "anti")
        )
        broadcast_joined_df = _join(
            keep_frequent(rows),
            broadcast(keep_frequent(self.table)),
            self.on,
            how,
            condition,
        )
        shuffle_lookup = copy(self)
        shuffle_lookup.table = drop_frequent(self.table)
        shuffle_joined_df = Lookup.join(
            shuffle_lookup,
            drop_frequent(rows),
            how,
            condition,
            probe.transform(drop_frequent),
        )
        return broadcast_joined_df.unionByName(shuffle_joined_df)

    def _busiest_keys(self, sample_df: DataFrame) -> DataFrame | None:
        """Select keys by frequency per byte, up to the broadcast limit; None if savings are too low."""
        sizes_df = self.table.select(
            *self.on, _estimate_row_bytes(self.table.schema).alias("_bytes")
        )
        sample_count = count_if(isnull("_bytes")).alias("_sightings")
        level = ceil(2 * log2((col("_sightings") + 1) / col("_bytes")))
        hash_bucket = pmod(xxhash64(*self.on), _BUCKETS_PER_LEVEL)
        key_stats_df, (total_sampled,) = checkpoint_with_metrics(
            sizes_df.unionByName(sample_df.select(*self.on), allowMissingColumns=True)
            .groupBy(*self.on)
            .agg(F.sum("_bytes").alias("_bytes"), sample_count)
            .withColumn("_lot", level * _BUCKETS_PER_LEVEL + hash_bucket),
            F.sum("_sightings"),
        )
        key_stats_df = key_stats_df.dropna()
        bucket_stats = (
            key_stats_df.groupBy("_lot").sum("_bytes", "_sightings").collect()
        )
        selected_buckets = []
        covered_rows = 0
        remaining_bytes = get_broadcast_limit(sample_df.sparkSession)
        for bucket, size_bytes, row_count in sorted(bucket_stats, reverse=True):
            if size_bytes <= remaining_bytes:
                selected_buckets.append(bucket)
                covered_rows = covered_rows + row_count
                remaining_bytes = remaining_bytes - size_bytes
        if not selected_buckets or covered_rows < _MIN_SHUFFLE_SAVINGS * total_sampled:
            return None
        return key_stats_df.filter(col("_lot").isin(selected_buckets)).select(*self.on)


class LargeLookup(Lookup):
    """A lookup with unique keys, known to be too large to broadcast; skips sizing and checkpointing."""

    is_empty = is_broadcast = False
    row_count = _size = inf
    _hot_in_table = None

    def __init__(self, table: DataFrame, *on: str) -> None:
        self.table = table
        self.on = on


def find_hot_keys(rows: DataFrame | Probe, on: Sequence[str]) -> DataFrame | None:
    """Return each hot `_key` with its salt bucket count (`_slices`), or None if there are none.

    Frequencies are estimated from a sample, which only affects partitioning, never the join result.
    A key is hot when it has more than one salt bucket's share of the rows. There are therefore fewer
    hot keys than buckets regardless of table size, so the result can always be broadcast.
    """
    sample_df = rows.sample if isinstance(rows, Probe) else _sample(rows.select(*on))
    spark = sample_df.sparkSession
    counts_df = sample_df.groupBy(struct(*on).alias("_key")).count()
    key_fraction = col("count") / counts_df.agg(F.sum("count")).scalar()
    num_salts = ceil(
        key_fraction * get_shuffle_partitions(spark) * _SALTS_PER_PARTITION
    ).cast("int")
    frequent_df = counts_df.filter(col("count") >= _MIN_SAMPLE_COUNT)
    hot_keys_df = frequent_df.select("_key", num_salts.alias("_slices")).filter(
        "_slices > 1"
    )
    arrow_table = hot_keys_df.toArrow()
    return (
        spark.createDataFrame(arrow_table, hot_keys_df.schema)
        if len(arrow_table)
        else None
    )


def _can_be_pooled(rows: DataFrame) -> bool:
    """Return whether the rows can be checkpointed and compared by value."""
    return not rows.isStreaming and not re.search(
        _NON_COMPARABLE_TYPES, rows.schema.simpleString()
    )


def _sample(rows: DataFrame) -> DataFrame:
    return rows.sample(PROBE_FRACTION, seed=0)


def _slice(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    hot: DataFrame,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in `skewed_df` and replicate matching `other_df` rows for every salt value.

    The salt is derived from a row's values and input partition ID. This spreads both the rows of one
    partition and identical rows from different partitions. Unlike a random salt, it is deterministic
    across task retries. Floating-point values might not be, so they are excluded from the hash.
    """

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_key", struct(*on)).join(
            broadcast(hot), "_key", "left"
        )
        return joined_df.select(*df.columns, salt.alias(name))

    num_salts = col("_slices")
    default_salt = lit(_NOT_HOT)
    hash_cols = [
        column
        for column, dtype in skewed_df.dtypes
        if not re.search(_UNHASHABLE_TYPES, dtype)
    ]
    row_salt = (
        pmod(F.hash(lit(0), *hash_cols), num_salts) + spark_partition_id()
    ) % num_salts
    all_salts = explode(coalesce(sequence(lit(0), num_salts - 1), array(default_salt)))
    return with_salt(skewed_df, coalesce(row_salt, default_salt)), with_salt(
        other_df, all_salts
    )


def _join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in on}
    predicates = [col(key) == col(key_aliases[key]) for key in on]
    if condition is not None:
        predicates.append(condition)
    joined_df = rows.join(
        table.withColumnsRenamed(key_aliases), reduce(and_, predicates), how
    )
    return joined_df.drop(*key_aliases.values())


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size: 8 bytes per field, plus overhead and variable-length data."""
    size_bytes = lit(8 * (len(schema) + 2))
    for field in schema:
        if element_size := _element_bytes(field.dataType):
            size_bytes += coalesce(16 + element_size * array_size(field.name), lit(0))
        elif isinstance(
            field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
        ):
            size_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return size_bytes


def _element_bytes(kind: DataType) -> int | None:
    """Return the element size in bytes for an array of fixed-width elements, otherwise None."""
    patterns = _ARRAYS_BY_ELEMENT_BYTES.items()
    return next(
        (
            size
            for size, pattern in patterns
            if re.fullmatch(pattern, kind.simpleString())
        ),
        None,
    )
