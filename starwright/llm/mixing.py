"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

1. The budget is split across sources by weight. Each target is capped at `max_epochs` times the
   source's size, and the excess is redistributed.
2. The mix consists of slots (`seats`) of one block each. A source's k-th slot has the quotient
   target / (2k - 1), and the highest quotients are selected. Slots are assigned to shards in that
   order, so each shard has an integer quota per source and any range of shards is also balanced.
3. A source's documents are shuffled with a seed, concatenated once per epoch and split into blocks.
   Its slots are filled epoch by epoch, starting at a seeded block offset. No word is repeated until
   all have been used once, and only documents at the ends of a block range are truncated.

Only ids and sizes are sorted, using range partitioning, so the corpus can be heavily skewed towards
one source.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    get,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starwright.llm.rows import to_keyed_rows, deduplicate_by_key, row_key
from starwright.operators.lookups import Lookup
from starwright.operators.ranking import with_running_sum
from starwright.session import get_shuffle_partitions
from starwright.storage.scratch import materialize_to_parquet

_ASCII_WHITESPACE = r"\x20\x09-\x0D"
_CLAIMS_PER_ROW = 256


class Mix(NamedTuple):
    """The sampling plan for a mix, stored as narrow tables. `serial` identifies each input row."""

    docs: DataFrame
    units: DataFrame
    seats: DataFrame
    spans: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` per `shard` and `source`."""
        return self.seats.groupBy("shard", "source").agg(count("*").alias("blocks"))

    def usage(self) -> DataFrame:
        """Return each input row's `size`, source size and `target`, and words sampled (`taken`)."""
        sampled_words = self.spans.groupBy("serial").agg(F.sum("words").alias("taken"))
        return self.units.join(
            sampled_words.hint("merge"), "serial", "left"
        ).selectExpr(
            "key.id AS doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled document span, with all input columns.

        `text` is sliced if the span covers only part of it. Adds the `epoch` and the `shard` in
        which the span starts, overwriting any columns of the same names.
        """
        rows = deduplicate_by_key(to_keyed_rows(self.docs, row_key()), self.units)
        sampled = Lookup(self.spans, "key").join(rows, probe=self.units)
        words = regexp_extract_all(
            "row.text", lit(f"[^{_ASCII_WHITESPACE}]+[{_ASCII_WHITESPACE}]*"), 0
        )
        span_text = array_join(F.slice(words, col("first_word") + 1, "words"), "")
        text = when(col("words") == col("size"), col("row.text")).otherwise(span_text)
        row = col("row").withField("text", text)
        row = row.withField("epoch", col("epoch")).withField("shard", col("shard"))
        return sampled.select(row.alias("row")).select("row.*")


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null text."""
    return coalesce(regexp_count(text, lit(f"[^{_ASCII_WHITESPACE}]+")), lit(0)).cast(
        "long"
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(lit([float(value) for value in weights]), source_index % len(weights))
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 128,
    shard_blocks: int = 65_536,
    seed: int = 0,
) -> Mix:
    """Mix documents by `source` to a budget of `budget_share` times their total word count.

    `weights` maps each `source` to a `weight`; null is a valid source. Weights of duplicate entries
    are summed, and sources without a positive weight are excluded. Each source ends up within about
    one block of its target. Only the last block of an exhausted source can be partial.

    Quotient ties are broken by source order. Texts without words are never sampled, duplicate rows
    count separately, and null ids are allowed. Empty input produces an empty mix. The result is
    deterministic for the same rows and seed, regardless of partitioning.
    """
    if budget_share < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "the budget cannot be negative, and epochs, blocks and shards not empty"
        )
    source_key = struct("source").alias("origin")
    doc_sizes = docs.select(row_key(), source_key, word_count("text").alias("size"))
    doc_sizes = materialize_to_parquet(
        doc_sizes.withColumn("serial", monotonically_increasing_id())
    )
    weights = weights.select(source_key, col("weight").cast("double"))
    sources = materialize_to_parquet(
        _compute_source_targets(doc_sizes, weights, budget_share, max_epochs)
    )
    doc_metadata = Lookup(sources, "origin", live=True).join(doc_sizes)
    slots = _allocate_block_slots(sources, max_epochs, block_words, shard_blocks)
    spans = _build_selected_spans(
        _split_into_blocks(doc_metadata, max_epochs, block_words, seed), slots
    )
    return Mix(docs, doc_metadata, slots, spans)


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Return each source's numeric id (`stream`), `source_size` and `target` word count."""
    sources = (
        doc_sizes.select("origin", "size")
        .unionByName(weights, allowMissingColumns=True)
        .groupBy("origin")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
        .filter("source_size IS NOT NULL")
    )
    cap = col("source_size") * max_epochs
    weight = greatest("weight", lit(0.0))
    # Water-filling: with sources ordered by cap / weight, `level` is the words per unit of weight
    # if all earlier sources are capped. It rises while that holds, so its maximum is the solution.
    asc_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "origin")
    capped_words = (
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    desc_window = Window.orderBy(
        try_divide(cap, weight).desc_nulls_first(), desc("origin")
    )
    remaining_weight = F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    budget = budget_share * F.sum("source_size").over(Window.partitionBy())
    source_levels = sources.withColumn(
        "level", try_divide(budget - capped_words, remaining_weight)
    )
    level = coalesce(F.max("level").over(Window.partitionBy()), lit(0.0))
    return source_levels.select(
        "origin",
        "origin.source",
        row_number()
        .over(Window.orderBy(asc_nulls_last("origin.source")))
        .alias("stream"),
        "source_size",
        least(cap.cast("double"), weight * level).alias("target"),
    )


def _allocate_block_slots(
    sources: DataFrame, max_epochs: int, block_words: int, shard_blocks: int
) -> DataFrame:
    """Allocate slots to sources, each with a zero-based per-source index (`draw`) and a `shard`."""
    sources = sources.filter("target > 0")
    total_target, num_sources = sources.agg(F.sum("target"), count("*")).first()
    total_slots = round((total_target or 0) / block_words)
    # Rounding shifts each source by at most half a slot, which bounds any source's allocation.
    max_slots = ceil(
        col("target") / (total_target or 1) * (total_slots + num_sources / 2) + 0.5
    )
    candidate_slots = least(
        max_slots, ceil(col("source_size") * max_epochs / block_words)
    )
    slot_indices_sql = f"sequence(low, least(low + {_CLAIMS_PER_ROW}, claims) - 1)"
    candidate_slots = (
        sources.select("stream", "source", "target", candidate_slots.alias("claims"))
        .selectExpr("*", f"explode(sequence(0, claims - 1, {_CLAIMS_PER_ROW})) AS low")
        .repartition(get_shuffle_partitions(sources.sparkSession), "stream", "low")
        .selectExpr("*", f"explode({slot_indices_sql}) AS draw")
        .selectExpr(
            "stream",
            "source",
            "draw",
            "target / (2 * draw + 1) AS quotient",
            "1 AS seat",
        )
    )
    ranked = with_running_sum(candidate_slots, "seat", [desc("quotient"), "stream"])
    allocated = ranked.filter(col("position") <= total_slots)
    return allocated.selectExpr(
        "stream", "source", "draw", f"(position - 1) DIV {shard_blocks} AS shard"
    )


def _split_into_blocks(
    doc_metadata: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Split documents into one segment per `block`, with the block's sampling order as `draw`."""
    shuffle_key = xxhash64(lit(seed), "key").alias("lot")
    doc_metadata = doc_metadata.filter("size > 0 AND target > 0")
    doc_metadata = doc_metadata.select(
        "serial", "key", "size", "stream", "source_size", shuffle_key
    )
    block_indices_sql = (
        f"sequence(low DIV {block_words}, (low + size - 1) DIV {block_words})"
    )
    # A block belongs to the pass over the source (`lap`) in which it ends.
    return (
        with_running_sum(
            materialize_to_parquet(doc_metadata), "size", ["lot", "serial"], ["stream"]
        )
        .selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .selectExpr("*", "epoch * source_size + running_sum - size AS low")
        .selectExpr("*", f"explode({block_indices_sql}) AS block")
        .selectExpr(
            "*",
            f"greatest(block * {block_words} - low, 0) AS first_word",
            f"least((block + 1) * {block_words} - low, size) AS end_word",
            f"((block + 1) * {block_words} - 1) DIV source_size AS lap",
        )
        .selectExpr(
            "*",
            f"lap * source_size DIV {block_words} AS lap_start",
            f"(lap + 1) * source_size DIV {block_words} AS lap_end",
            f"shiftright(xxhash64({seed}, stream, lap), 1) AS turn",
        )
        .selectExpr("*", "lap_start + pmod(block + turn, lap_end - lap_start) AS draw")
    )


def _build_selected_spans(segments: DataFrame, slots: DataFrame) -> DataFrame:
    """Merge the selected blocks' segments into contiguous word spans per document and epoch."""
    doc_window = Window.partitionBy("serial").orderBy("epoch", "block")
    # Force a sort-merge join: slots grow with the corpus, but compress so well that Spark would
    # otherwise broadcast them.
    return (
        segments.join(slots.hint("merge"), ["stream", "draw"])
        .withColumn("run", col("block") - row_number().over(doc_window))
        .groupBy("serial", "key", "size", "epoch", "run")
        .agg(
            F.min("first_word").cast("int").alias("first_word"),
            (F.max("end_word") - F.min("first_word")).cast("int").alias("words"),
            min_by("shard", "block").alias("shard"),
        )
        .drop("run")
    )
