"""MinHash fingerprints, and near-duplicate classes from banded signatures and exact Jaccard.

A signature holds, for each of many universal hash permutations, the smallest permuted shingle.
Texts whose signatures agree in a whole band are candidates, and candidates are linked only if the
Jaccard similarity of their shingle sets reaches the threshold. That takes two passes, so that a
huge group of near copies is not compared pair by pair:

1. Every candidate is checked against the smallest text that it shares a band with.
2. Where a band is still shared by several classes, their texts are all compared, in tiles, except
   for those of the largest class among themselves.

No band is capped. With the default bands, a pair at 0.8 is no candidate once in 20,000 times.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from starwright.llm.hash_filter import HashFilter
from starwright.llm.linking import (
    link_similar_pairs,
    linked_classes,
    assign_comparison_blocks,
)
from starwright.llm.rows import row_key, with_canonical_key
from starwright.llm.tasks import map_texts, slice_by_bytes, to_python_strings
from starwright.llm.text import encode_characters, rolling_hashes, mix64, spelling
from starwright.operators.lookups import Lookup
from starwright.storage.scratch import releasing_scratch, materialize_to_parquet

_VALUE_BYTES = 4
_SHINGLE_BATCH_SIZE = 1024

# A tile holds this many characters. Each text counts for some more, which bounds their number.
_TILE_CHARACTERS = 500_000
_TEXT_OVERHEAD = 500


@dataclass(frozen=True)
class MinHash:
    """A family of signatures. Only signatures of the same family can be compared.

    Shingles are runs of lower-cased words, which end at white space. A shorter text is one shingle,
    and so is one without words. A null text is empty.
    """

    permutations: int = 128
    shingle_words: int = 5
    band_rows: int = 5
    seed: int = 1

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 1 <= self.band_rows <= self.permutations:
            raise ValueError(
                "shingles need a word, and a band from one row to all permutations"
            )

    def signature(self, text: Column | str) -> Column:
        """The signature of a whole text as bytes: a big-endian 32-bit minimum per permutation."""
        return map_texts(text, self._signatures, "binary")

    def likeness(self, left: Column, right: Column) -> Column:
        """The share of equal values in two signatures, which estimates the Jaccard similarity."""
        places = sequence(
            lit(1), lit(self.permutations * _VALUE_BYTES), lit(_VALUE_BYTES)
        )
        width = lit(_VALUE_BYTES)

        def equal_values(pair: Column) -> Column:
            one, other = pair[0], pair[1]
            return F.filter(
                places, lambda at: one.substr(at, width) == other.substr(at, width)
            )

        # A lambda may not call Python, so the signatures are passed to it as a value.
        equal = transform(array(array(left, right)), equal_values)[0]
        return size(equal) / self.permutations

    def bands(self, signature: Column) -> Column:
        """An array with a 64-bit hash of each band's place and values."""
        width = self.band_rows * _VALUE_BYTES
        starts = range(1, self.permutations // self.band_rows * width, width)
        return array(*(xxhash64(lit(at), signature.substr(at, width)) for at in starts))

    def shingles(self, texts: list[str]) -> list[np.ndarray]:
        """The 64-bit hashes of each text's shingles, repeats included."""
        words = encode_characters(texts, spelling("visible")).words()
        runs = rolling_hashes(words.hashes, self.shingle_words)
        return [
            (
                runs[start : stop - self.shingle_words + 1]
                if stop - start >= self.shingle_words
                else rolling_hashes(words.hashes[start:stop], stop - start)
            )
            for start, stop in pairwise(words.bounds.tolist())
        ]

    def _signatures(self, texts: list[str]) -> list[bytes]:
        # With an odd factor, x -> factor * x + term permutes the 32-bit numbers.
        draws = np.arange(1, 2 * self.permutations + 1, dtype=np.uint64)
        draws = mix64(mix64(draws) + np.uint64(self.seed)).astype(np.uint32)
        factors, terms = draws.reshape(2, -1, 1)
        factors |= 1
        signatures = []
        for shingles in self.shingles(texts):
            shingles = shingles.astype(np.uint32)
            least = np.full(self.permutations, np.iinfo(np.uint32).max, np.uint32)
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = factors * shingles[start : start + _SHINGLE_BATCH_SIZE]
                permuted += terms
                np.minimum(least, permuted.min(axis=1), out=least)
            signatures.append(least.astype(">u4").tobytes())
        return signatures


def text_hash(text: Column | str) -> Column:
    """The 64-bit hash under which equal texts are handled once; null is empty."""
    return xxhash64(coalesce(text, lit("")))


@releasing_scratch
def near_duplicate_classes(
    docs: DataFrame, threshold: float = 0.8, family: MinHash = MinHash()
) -> DataFrame:
    """Each row's `doc_id`, `text_hash` and `class_id`, the smallest id that it is linked to.

    Texts link when their Jaccard similarity is `threshold` or more, and a class holds all that are
    linked directly or not. Null and empty texts are one class. Repeated rows stay repeated, null
    ids are passed over in naming a class, and other columns are ignored. No rows give no rows.
    """
    docs = docs.select("doc_id", "text")
    node = text_hash("text").alias("node")
    weight = (coalesce(length("text"), lit(0)) + _TEXT_OVERHEAD).alias("weight")
    signed = docs.select(
        row_key(), node, weight, family.signature("text").alias("signature")
    )
    banded = signed.withColumn("bands", family.bands(col("signature")))
    sketches = materialize_to_parquet(banded.drop("signature"))

    members = _find_band_collisions(sketches.drop("key"))
    candidates = HashFilter(members.select("node"))
    texts = candidates.screen(docs.select(node, "text"), col("node"))
    texts = materialize_to_parquet(texts.distinct())

    def similar(meeting: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        column = meeting["text"].combine_chunks()
        parts = (
            family.shingles(to_python_strings(column[rows]))
            for rows in slice_by_bytes(column)
        )
        return _jaccard_pairs(
            [np.unique(one) for part in parts for one in part], threshold
        )

    def verify(groups: DataFrame) -> DataFrame:
        meetings = materialize_to_parquet(
            assign_comparison_blocks(materialize_to_parquet(groups), _TILE_CHARACTERS)
        )
        return link_similar_pairs(
            Lookup(texts, "node", live=True).join(meetings), similar
        )

    classes = linked_classes(verify(_group_by_pivot(members)))
    classes = linked_classes(
        classes.union(verify(_find_unresolved_groups(members, classes)))
    )
    marked = with_canonical_key(sketches.select("key", "node"), classes)
    return marked.selectExpr(
        "key.id AS doc_id", "node AS text_hash", "first.id AS class_id"
    )


def _find_band_collisions(sketches: DataFrame) -> DataFrame:
    """The texts of each `band` that several texts have, and the smallest of them as `pivot`."""
    banded = sketches.select("node", "weight", explode("bands").alias("band"))
    ranges = banded.groupBy("band").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    shared = Lookup(ranges.filter("pivot != last").drop("last"), "band")
    likely = HashFilter(shared.table.select("band")).screen(banded, col("band"))
    return materialize_to_parquet(shared.join(likely.distinct(), probe=likely))


def _group_by_pivot(members: DataFrame) -> DataFrame:
    """Groups of a pivot and the texts whose smallest pivot it is."""
    texts = members.groupBy("node", "weight").agg(F.min("pivot").alias("group"))
    followers = texts.filter("node != group").withColumn("settled", lit(True))
    pivots = texts.join(
        followers.selectExpr("group AS node").distinct(), "node", "semi"
    )
    return followers.union(
        pivots.selectExpr("node", "weight", "node AS group", "false AS settled")
    )


def _find_unresolved_groups(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Groups that cover the bands with several classes; a group's largest class is `settled`.

    Bands with the same smallest class form one group, so that texts which share many bands are
    sent to one group instead of many.
    """
    classed = members.join(classes, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    classed = materialize_to_parquet(classed)
    ranges = classed.groupBy("band").agg(
        F.min("root").alias("group"), F.max("root").alias("last")
    )
    grouped = Lookup(ranges.filter("group != last"), "band").join(classed)
    grouped = materialize_to_parquet(
        grouped.select("group", "node", "weight", "root").distinct()
    )
    sizes = grouped.groupBy("group", "root").agg(F.sum("weight").alias("weight"))
    largest = sizes.groupBy("group").agg(
        F.max(struct("weight", "root"))["root"].alias("largest")
    )
    marked = Lookup(largest, "group").join(grouped)
    return marked.selectExpr("group", "node", "weight", "root = largest AS settled")


def _jaccard_pairs(
    sets: list[np.ndarray], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of sets whose Jaccard similarity reaches the threshold, by position."""
    sizes = np.array([len(one) for one in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, shingles, holders = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )

    # A set that shares too little with all the others together cannot be close to any one.
    shared = holders[shingles] > 1
    possible = np.bincount(owners[shared], minlength=len(sets)) / sizes >= threshold
    kept = np.flatnonzero(possible)
    entries = shared & possible[owners]
    rows = np.searchsorted(kept, owners[entries])
    used, columns = np.unique(shingles[entries], return_inverse=True)

    order = np.argsort(columns)
    cuts = np.searchsorted(
        columns[order], range(_SHINGLE_BATCH_SIZE, len(used), _SHINGLE_BATCH_SIZE)
    )
    common = np.zeros((len(kept), len(kept)))
    for part in np.split(order, cuts):
        holds = np.zeros((len(kept), min(len(used), _SHINGLE_BATCH_SIZE)), np.float32)
        holds[rows[part], columns[part] % _SHINGLE_BATCH_SIZE] = 1
        common += holds @ holds.T
    common /= sizes[kept, None] + sizes[kept] - common
    left, right = np.nonzero(np.triu(common >= threshold, 1))
    return kept[left], kept[right]
