"""Tests for dropping documents without shuffling the retained ones."""

import pytest
from pyspark.sql.functions import col, lit, when

from starwright.llm import rows as keyed_rows
from starwright.llm.hash_filter import HashFilter
from starwright.llm.rows import keep_canonical_rows, row_key
from starwright.storage.scratch import materialize_to_parquet
from tests.support import rows
from tests.test_volume import shuffled_bytes

pytestmark = pytest.mark.usefixtures("as_if_large")


def ids_after_dropping_every_twentieth(spark) -> list[int]:
    # Synthetic text: 4 kB of hard-to-compress hex digits per document.
    text_expr = "array_join(transform(sequence(1, 64), n -> sha2(concat(id, ' ', n), 256)), '') AS text"
    docs_df = materialize_to_parquet(
        spark.range(1000).selectExpr("id AS doc_id", text_expr)
    )
    other_key = col("key").withField("id", lit(-1).cast("long"))
    canonical_key = when(col("key.id") % 20 == 0, other_key).otherwise(col("key"))
    canonical_df = keep_canonical_rows(
        docs_df, row_key(), docs_df.select(row_key()).withColumn("first", canonical_key)
    )
    return [doc_id for doc_id, _ in rows(canonical_df)]


def test_retained_texts_are_not_shuffled(spark):
    bytes_before = shuffled_bytes(spark)
    assert ids_after_dropping_every_twentieth(spark) == [
        n for n in range(1000) if n % 20
    ]
    assert shuffled_bytes(spark) - bytes_before < 1_000_000


def test_saturated_hash_filter_drops_no_extra_rows(spark, monkeypatch):
    monkeypatch.setattr(
        keyed_rows, "HashFilter", lambda hashes: HashFilter(hashes, cell_bits=0)
    )
    assert ids_after_dropping_every_twentieth(spark) == [
        n for n in range(1000) if n % 20
    ]
