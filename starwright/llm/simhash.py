"""Near-duplicate removal by 64-bit SimHash, with deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment
differs in at most one bit. Each segment is therefore indexed once per bit, with that bit as a
wildcard. Fingerprints that share a variant are joined and their full distance is verified, so there
are no false negatives. Equal fingerprints are indexed once, and skewed variants are compared in
tiles.
"""

from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, count, expr, lit, posexplode, xxhash64
from xxhash import xxh64_intdigest

from starwright.llm.hash_filter import HashFilter
from starwright.llm.linking import (
    link_similar_pairs,
    linked_classes,
    assign_comparison_blocks,
)
from starwright.llm.rows import keep_canonical_rows, row_key, with_canonical_key
from starwright.llm.tasks import map_texts
from starwright.operators.lookups import Lookup
from starwright.session import get_shuffle_partitions
from starwright.storage.scratch import releasing_scratch, materialize_to_parquet

SHINGLE_SEED = 42

# A variant with more fingerprints than this is compared in tiles instead of by a self-join.
_MAX_SELF_JOIN_MEMBERS = 16
_TILE_MEMBERS = 512


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half the shingles, counting duplicates. A text with fewer than
    `shingle_words` words forms one shingle. Null text or text with no words hashes to zero.
    """

    def hash_batch(texts: list[str]) -> list[int]:
        return [
            _simhash(text.encode().lower().split(), shingle_words) for text in texts
        ]

    return map_texts(text, hash_batch, "long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's smallest id).

    Rows are connected when their fingerprints differ in at most `max_bits` bits, so all texts with
    no words form one group. Duplicate rows are preserved. Null ids are skipped when choosing
    `component_id`, and other columns are ignored. Empty input gives empty output.
    """
    groups = _assign_duplicate_groups(
        docs.select("doc_id", "text"), shingle_words, max_bits
    )
    return groups.selectExpr(
        "key.id AS doc_id", "node AS fingerprint", "first.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the `near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. A row hash breaks ties.
    """
    return keep_canonical_rows(
        docs, row_key(), _assign_duplicate_groups(docs, shingle_words, max_bits)
    )


def find_hamming_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Return edges between the distinct fingerprints in `node`.

    The edges give the same connected components as all pairs within Hamming distance `max_bits`.
    """
    variants = _explode_bit_variants(nodes, max_bits)
    group_sizes = variants.groupBy("group").agg(count("*").alias("size"))
    shared_groups = Lookup(group_sizes.filter("size > 1"), "group")
    candidates = HashFilter(shared_groups.table.select("group")).screen(
        variants, col("group")
    )
    members = materialize_to_parquet(shared_groups.join(candidates))

    small_groups = members.filter(col("size") <= _MAX_SELF_JOIN_MEMBERS)
    diff_bits = col("node").bitwiseXOR(col("root"))
    # Fingerprints with an equal segment share all its variants; emit the pair only for the first.
    should_emit = (diff_bits.bitwiseAND(col("wildcard")) != 0) | col("leads")
    self_join_edges = small_groups.join(
        small_groups.selectExpr("group", "node AS root"), "group"
    ).filter(
        (col("root") < col("node")) & (bit_count(diff_bits) <= max_bits) & should_emit
    )

    def find_similar_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = tile["node"].to_numpy().view(np.uint64)
        return np.nonzero(
            np.triu(
                np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_bits, 1
            )
        )

    large_groups = members.filter(col("size") > _MAX_SELF_JOIN_MEMBERS)
    large_groups = large_groups.selectExpr(
        "group", "node", "1 AS weight", "false AS settled"
    )
    tiled_edges = link_similar_pairs(
        assign_comparison_blocks(large_groups, _TILE_MEMBERS), find_similar_pairs
    )
    return self_join_edges.select("node", "root").union(tiled_edges).distinct()


@releasing_scratch
def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_bits: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_bits < 64:
        raise ValueError("shingle_words must be positive, and max_bits from 0 to 63")
    fingerprints = materialize_to_parquet(
        docs.select(row_key(), fingerprint("text", shingle_words).alias("node"))
    )
    # Each row explodes into 64 variants, so use more partitions than the input size suggests.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    nodes = materialize_to_parquet(
        fingerprints.select("node").distinct().repartition(num_partitions)
    )
    return with_canonical_key(
        fingerprints, linked_classes(find_hamming_links(nodes, max_bits))
    )


def _explode_bit_variants(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Emit one row per fingerprint bit. `group` hashes its position and the rest of its segment."""
    num_segments = max_bits // 2 + 1
    segment_bounds = [
        64 * segment // num_segments for segment in range(num_segments + 1)
    ]
    mask_values = [
        (1 << high) - (1 << low) - (1 << bit)
        for low, high in pairwise(segment_bounds)
        for bit in range(low, high)
    ]
    masks = lit(np.array(mask_values, np.uint64).view(np.int64))
    return nodes.select("node", posexplode(masks).alias("bit", "rest")).select(
        "node",
        xxhash64("bit", col("node").bitwiseAND(col("rest"))).alias("group"),
        expr("shiftleft(1L, bit)").alias("wildcard"),
        col("bit").isin(segment_bounds).alias("leads"),
    )


def _simhash(words: list[bytes], shingle_words: int) -> int:
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )
