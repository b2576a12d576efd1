"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The folder contains `documents`, `labels` for a subset of them, `benchmark` items and web `pages`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad

from starwright.llm.decontamination import find_contamination
from starwright.llm.language import fit_language_model, identify_language
from starwright.llm.minhash import near_duplicate_classes
from starwright.llm.mixing import Mix, assign_cyclic_weights, mix_sources
from starwright.llm.quality import QualityModel, fit_quality_model, score_quality
from starwright.llm.sharding import ShardTree, assign_shards
from starwright.llm.simhash import near_duplicate_groups
from starwright.llm.token_files import read_token_files, write_token_files
from starwright.llm.toxicity import fit_toxicity_model, score_toxicity
from starwright.llm.warc import read_warc, write_warc
from starwright.storage.scratch import new_scratch_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 2
SHARDS = ShardTree.regular(regions=2, racks_each=4, shards_each=5)
ROW_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item, score and match position."""
    docs, items = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items)


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a source mix with a budget of 1.5 times the corpus word count and at most 2 epochs."""
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget_share=1.5,
        max_epochs=2,
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the word count the standard mix uses from each document, with its source's target."""
    return build_standard_mix(read_table(spark, source_dir, "documents")).usage()


def minhash_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate class (five-word shingles, Jaccard >= 0.8)."""
    classes = near_duplicate_classes(read_table(spark, source_dir, "documents"))
    return classes.select("doc_id", "class_id")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's nearest language, flagging poor matches as `rejected`.

    One fifth of the documents is `held_out` from training to evaluate accuracy.
    """
    docs = read_table(spark, source_dir, "documents")
    held_out = _in_fold(0, 5)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    lang_pred = col("nearest_lang").alias("lang_pred")
    return predictions.select(
        "doc_id",
        _held_out_flag(held_out),
        lang_pred,
        "score",
        "cross_entropy",
        "rejected",
    )


def store_tokens(
    docs: DataFrame, output_dir: str | None, tokenizer_file: str | None
) -> DataFrame:
    """Write documents as token files and read back each document's offset, length and checksum.

    By default, files are written to scratch space and the tokenizer is loaded from `TOKENIZER_DIR`.
    """
    spark = docs.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_files(docs, output_dir, tokenizer_file, END_ID)
    tokenized_docs = read_token_files(spark, output_dir, as_bytes=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_tokens(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as bit-packed token files; see `store_tokens`."""
    return store_tokens(
        read_table(spark, source_dir, "documents"), output_dir, tokenizer_file
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash and group (three-word shingles, Hamming distance <= 2)."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity. One third of the documents is `held_out` from training."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _in_fold(1, 3)
    model = fit_toxicity_model(
        docs, read_table(spark, source_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_toxicity(docs, model), held_out, MIN_TOXICITY)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's shard (out of 40) and slot, and its shard if one more were added."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    grown_shard = SHARDS.grown().shard_of(col("doc_id"))
    return assign_shards(docs, SHARDS).withColumn("grown_shard", grown_shard)


def archived_pages(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files, by default to scratch space, and return record metadata."""
    output_dir = output_dir or new_scratch_path(spark, "warc")
    write_warc(read_table(spark, source_dir, "pages"), output_dir)
    records = read_warc(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def fit_standard_quality_model(docs: DataFrame, source_dir: str) -> QualityModel:
    """Train a quality model on `docs`, holding out the labels of one fifth of them."""
    labels = read_table(docs.sparkSession, source_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_in_fold(0, 5)))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality. One fifth of the documents is `held_out` from training."""
    docs = read_table(spark, source_dir, "documents")
    scored_docs = score_quality(docs, fit_standard_quality_model(docs, source_dir))
    return _select_predictions(scored_docs, _in_fold(0, 5), MIN_QUALITY)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership. A null id yields null, so it is neither trained on nor held out."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _held_out_flag(held_out: Column) -> Column:
    return coalesce(held_out, lit(False)).alias("held_out")


def _select_predictions(
    scored_docs: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select("doc_id", _held_out_flag(held_out), "score", predicted)
