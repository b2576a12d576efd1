"""Detect benchmark contamination in training documents, including edited or reworded copies.

1. Compute corpus word frequencies. A seed is a word n-gram from a benchmark item, and it is rare if
   its words are unlikely to co-occur by chance given their frequencies. Unlike counting the n-gram
   itself, this still works for an item that has leaked into many documents.
2. Use a Bloom filter of the rare seeds to extract short candidate passages from the documents. Only
   these passages are shuffled, and they are joined to the items with the seed as the join key.
3. Score each candidate passage-item pair with word-level Smith-Waterman alignment.

The benchmark is never collected to the driver, so it can be of any size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    percent_rank,
    posexplode,
    product,
    size,
    struct,
    xxhash64,
)

from starwright.llm.hash_filter import HashFilter, might_contain
from starwright.llm.rows import KEY_TYPE, to_keyed_rows, row_key, anti_join_keys
from starwright.llm.tasks import (
    map_batches,
    map_texts,
    slice_by_bytes,
    to_python_strings,
)
from starwright.llm.text import (
    Characters,
    encode_characters,
    rolling_hashes,
    spelling,
    count_values,
)
from starwright.operators.lookups import Lookup
from starwright.storage.scratch import releasing_scratch, materialize_to_parquet

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

# Minimum score, in matching words, to rule out chance matches. Shorter items must match in full.
MIN_MATCH_WORDS = 8
# A score equivalent to this many matching words is sufficient regardless of item length.
SUFFICIENT_MATCH_WORDS = 20


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    min_score: float = 0.5,
    seed_words: int = 3,
    max_chance: float = 1e-7,
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) found in it.

    Each row has `doc_id`, `item_id`, the best match's `score` (1 is verbatim) and its code point
    range [`start`, `end`). Ties go to the earliest match. A match must score at least `min_score`,
    with that threshold bounded by `MIN_MATCH_WORDS` and `SUFFICIENT_MATCH_WORDS`. It must also
    contain a rare seed: `seed_words` consecutive words whose frequencies multiply to at most
    `max_chance`, or that rank in the rarer half of the item's seeds.

    Words are case-insensitive sequences of letters and digits. Texts that are null or shorter than
    a seed never match. Duplicate rows are reported once, and null ids are preserved. Other columns
    are ignored. The result is empty if either input is empty.
    """
    matches = _copies(
        docs.select("doc_id", "text"), items, min_score, seed_words, max_chance
    )
    return matches.selectExpr("key.id AS doc_id", "item_id", "score", "start", "end")


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    min_score: float = 0.5,
    seed_words: int = 3,
    max_chance: float = 1e-7,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all columns.

    A clean row is kept even if it shares its id with a contaminated row.
    """
    contaminated_keys = (
        _copies(docs, items, min_score, seed_words, max_chance).select("key").distinct()
    )
    return anti_join_keys(to_keyed_rows(docs, row_key()), contaminated_keys).select(
        "row.*"
    )


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's raw score and its [start, end) word range in `passage`."""
    # Each cell packs its score into the high 32 bits and its path's start column into the low 32.
    scale = 1 << 32
    initial_row = np.arange(len(passage) + 1, dtype=np.int64)
    gap_penalties = initial_row * (GAP * scale)
    row, best = initial_row, initial_row.copy()
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        row = np.maximum(row + GAP * scale, initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    end = int(np.argmax(best // scale))
    score, start = divmod(int(best[end]), scale)
    return score, start, end


@releasing_scratch
def _copies(
    docs: DataFrame,
    items: DataFrame,
    min_score: float,
    seed_words: int,
    max_chance: float,
) -> DataFrame:
    if seed_words < 1:
        raise ValueError("a seed needs at least one word")
    items = materialize_to_parquet(_hash_items(items, seed_words))
    seeds = materialize_to_parquet(
        _find_rare_seeds(
            items, _compute_word_frequencies(docs, items), seed_words, max_chance
        )
    )
    max_item_words = items.agg(F.max(size("words"))).first()[0] or 1
    # Upper bound on the number of words an alignment with a positive score can span.
    max_span = max_item_words * (1 + MATCH // -GAP)
    passages = _find_candidate_passages(
        docs.select(row_key(), "text"), seeds, seed_words, max_span
    )
    passages = materialize_to_parquet(
        passages.withColumn("passage", monotonically_increasing_id())
    )

    hits = passages.select("passage", explode("seeds").alias("seed"))
    pairs = (
        Lookup(seeds, "seed", live=True).join(hits).select("passage", "item").distinct()
    )
    pairs = materialize_to_parquet(pairs)
    candidates = Lookup(passages.drop("seeds"), "passage", live=True).join(pairs)
    candidates = Lookup(items.drop("seeds"), "item", live=True).join(
        candidates, probe=pairs
    )
    alignments = map_batches(
        candidates,
        _align_batch,
        f"key {KEY_TYPE}, item long, item_id long, size int, points long, start long, end long",
    )
    min_words = greatest(col("size") * min_score, least("size", lit(MIN_MATCH_WORDS)))
    matches = alignments.filter(
        col("points") >= MATCH * least(min_words, lit(SUFFICIENT_MATCH_WORDS))
    )
    best = F.min(struct((-col("points")).alias("loss"), "start", "end")).alias("best")
    best_matches = matches.groupBy("key", "item", "item_id", "size").agg(best)
    score = -col("best.loss") / (MATCH * col("size"))
    return best_matches.select(
        "key", "item_id", score.alias("score"), "best.start", "best.end"
    )


def _normalize_texts(texts: list[str]) -> Characters:
    return encode_characters(texts, spelling("alphanumerics"))


def _hash_items(items: DataFrame, seed_words: int) -> DataFrame:
    """Return each distinct `item` with its `item_id` and the hashes of its `words` and `seeds`."""

    def hash_texts(texts: list[str]) -> list[tuple]:
        words = _normalize_texts(texts).words()
        return [
            (
                word_hashes.view(np.int64),
                rolling_hashes(word_hashes, seed_words).view(np.int64),
            )
            for word_hashes in np.split(words.hashes, words.bounds[1:-1])
        ]

    hashes = map_texts(
        "text", hash_texts, "struct<words: array<long>, seeds: array<long>>"
    )
    items = items.select(col("item_id").cast("long"), "text").distinct()
    items = items.select(
        xxhash64("item_id", "text").alias("item"), "item_id", hashes.alias("of")
    )
    return items.select("item", "item_id", "of.*")


def _compute_word_frequencies(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the relative corpus frequency (`share`) of each item `word` found in the corpus."""
    bloom_filter = HashFilter(items.select(explode("words"))).to_numpy()

    def count_words(batch: pa.RecordBatch) -> Iterator[tuple]:
        texts = batch["text"]
        total_words = 0
        candidate_hashes = []
        for row_slice in slice_by_bytes(texts):
            hashes = (
                _normalize_texts(to_python_strings(texts[row_slice])).words().hashes
            )
            total_words += len(hashes)
            candidate_hashes.append(hashes[might_contain(bloom_filter, hashes)])
        yield count_values(candidate_hashes)
        yield [None], [total_words]

    counts = map_batches(docs.select("text"), count_words, "word long, count long")
    counts = materialize_to_parquet(
        counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    total = counts.filter("word IS NULL").select("count").scalar()
    return counts.filter("word IS NOT NULL").select(
        "word", (col("count") / total).alias("share")
    )


def _find_rare_seeds(
    items: DataFrame, word_frequencies: DataFrame, seed_words: int, max_chance: float
) -> DataFrame:
    """Return (`item`, `seed`) pairs for the rare seeds whose words all occur in the corpus."""
    words = items.select(
        "item", posexplode(arrays_zip("words", "seeds")).alias("place", "at")
    )
    words = words.selectExpr("item", "place", "at.words AS word", "at.seeds AS seed")
    item_window = Window.partitionBy("item")
    seed_window = item_window.orderBy("place").rangeBetween(0, seed_words - 1)
    return (
        Lookup(word_frequencies, "word")
        .join(words)
        .withColumn("chance", product("share").over(seed_window))
        .withColumn("occurring", count("*").over(seed_window))
        .filter(col("occurring") == seed_words)
        .withColumn("standing", percent_rank().over(item_window.orderBy("chance")))
        .filter((col("chance") <= max_chance) | (col("standing") <= 0.5))
        .select("item", "seed")
        .distinct()
    )


def _find_candidate_passages(
    docs: DataFrame, seeds: DataFrame, seed_words: int, max_span: int
) -> DataFrame:
    """Extract `text` and `offset` around each `max_span`-word chunk that may contain a rare seed."""
    bloom_filter = HashFilter(seeds.select("seed")).to_numpy()

    def extract_passages(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row_slice in slice_by_bytes(batch["text"]):
            texts = to_python_strings(batch["text"][row_slice])
            chars = _normalize_texts(texts)
            words = chars.words()
            ngram_hashes = rolling_hashes(words.hashes, seed_words)
            hits = np.flatnonzero(might_contain(bloom_filter, ngram_hashes))
            doc_indices = np.searchsorted(words.bounds, hits, "right") - 1
            within_doc = hits + seed_words <= words.bounds[doc_indices + 1]
            hits = hits[within_doc]
            doc_indices = doc_indices[within_doc]
            chunk_starts = hits - (hits - words.bounds[doc_indices]) % max_span
            chunk_starts, first_hit_indices = np.unique(chunk_starts, return_index=True)
            if not len(chunk_starts):
                continue
            doc_indices = doc_indices[first_hit_indices]
            low = np.maximum(chunk_starts - max_span, words.bounds[doc_indices])
            high = np.minimum(
                chunk_starts + 2 * max_span, words.bounds[doc_indices + 1]
            )
            starts = words.starts[low] - chars.starts[doc_indices]
            ends = words.ends[high - 1] - chars.starts[doc_indices]
            spans = zip(doc_indices, starts, ends, strict=True)
            passage_texts = [
                texts[doc_index][start:end] for doc_index, start, end in spans
            ]
            passage_seeds = np.split(
                ngram_hashes[hits].view(np.int64), first_hit_indices[1:]
            )
            yield batch["key"][row_slice].take(
                doc_indices
            ), starts, passage_texts, passage_seeds

    passages = map_batches(
        docs,
        extract_passages,
        f"key {KEY_TYPE}, offset long, text string, seeds array<long>",
    )
    return passages.withColumn("seeds", array_distinct("seeds"))


def _align_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
    for row_slice in slice_by_bytes(batch["text"]):
        sub_batch = batch[row_slice]
        chars = _normalize_texts(to_python_strings(sub_batch["text"]))
        words = chars.words()
        hashes, results = words.hashes.view(np.int64), []
        for item, low, high in zip(
            sub_batch["words"], words.bounds, words.bounds[1:], strict=False
        ):
            score, start, end = align(item.values.to_numpy(), hashes[low:high])
            results.append(
                (len(item), score, words.starts[low + start], words.ends[low + end - 1])
            )
        sizes, scores, starts, ends = np.array(results).T
        offsets = sub_batch["offset"].to_numpy() - chars.starts
        key_columns = sub_batch["key"], sub_batch["item"], sub_batch["item_id"]
        yield *key_columns, sizes, scores, starts + offsets, ends + offsets
