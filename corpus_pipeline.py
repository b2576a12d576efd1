"""Prepare training tokens from raw documents: filter, deduplicate, decontaminate, mix, encode.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. All but the last return only the columns of `documents`. Null text
is treated as empty, ids may be null or duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starwright.llm import queries
from starwright.llm.decontamination import drop_contaminated
from starwright.llm.quality import drop_low_quality
from starwright.llm.simhash import drop_near_duplicates
from starwright.storage.scratch import releasing_scratch, materialize_to_parquet

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all rows if there are no labels."""
    model = queries.fit_standard_quality_model(docs, sf_dir)
    return drop_low_quality(docs.select(COLUMNS), model, queries.MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_bits=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of a benchmark item."""
    return drop_contaminated(
        docs.select(COLUMNS), queries.read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to target weights. Documents are duplicated, kept, truncated or dropped."""
    mixed = queries.build_standard_mix(docs.select(COLUMNS)).documents()
    return mixed.withColumn("n_chars", length("text").cast("long")).select(COLUMNS)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write bit-packed token files and return each row's location, length and checksum."""
    return queries.store_tokens(docs, output_dir, tokenizer_file=None)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing token files to `output_dir` or to scratch space.

    Each stage's output is materialized to Parquet, so losing an executor only reruns that
    executor's tasks. The intermediate tables are deleted at the end.
    """

    @releasing_scratch
    def run_stages(docs: DataFrame) -> DataFrame:
        *preprocessing_stages, (_, final_stage) = STAGES
        for _, stage in preprocessing_stages:
            docs = materialize_to_parquet(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir, output_dir)

    return run_stages(queries.read_table(spark, sf_dir, "documents"))
