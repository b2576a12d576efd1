"""Loading of inbound files as binary rows, so that many small files can be decoded in parallel."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000


def read_deliveries(
    spark: SparkSession, path: str, feed: str, charset: str | None = None
) -> DataFrame:
    """Read the files under a path or glob into the `inbound_files` schema."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            col("path").alias("file_name"),
            lit(feed).alias("feed"),
            col("modificationTime").cast("timestamp_ntz").alias("delivered_at"),
            lit(charset).cast("string").alias("charset"),
            "content",
        )
    )


def parse_files(
    files: DataFrame,
    parser: Callable[[bytes], Sequence[Sequence[Any]]],
    record_schema: str,
) -> DataFrame:
    """Parse each file's `content` into rows of `file_name`, the record fields and `reason`.

    `parser` must raise ValueError for an unparseable file. That file produces a single row with
    the error message in `reason`, and other files are unaffected.
    """
    schema = StructType.fromDDL(f"file_name string, {record_schema}, reason string")
    arrow_schema = to_arrow_schema(schema)
    null_record = [None] * (len(schema) - 2)

    def parse_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for name, content in zip(*batch.columns, strict=True):
            try:
                records, reason = parser(content.as_py() or b""), None
            except ValueError as error:
                records, reason = [null_record], str(error)
            file_name = name.as_py()
            yield from ((file_name, *record, reason) for record in records)

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batched(parse_rows(batch), _ROWS_PER_BATCH):
                yield pa.record_batch(
                    list(zip(*chunk, strict=True)), schema=arrow_schema
                )

    return files.select("file_name", "content").mapInArrow(parse_batches, schema)
