"""Read and write a corpus as bit-packed token files, ordered by document id.

The texts are sorted once. Each task then tokenises its range partition and streams it into files in
the `packing` format, using the minimum bit width for the vocabulary. An `index` Parquet table in
the same folder lists the files and their start offsets in the global token sequence.
"""

from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from starwright.llm.files import (
    create_file,
    repartition_by_file,
    require_empty_folder,
    open_file,
    task_file_name,
)
from starwright.llm.packing import PackedReader, PackedWriter
from starwright.llm.tasks import (
    map_batches,
    map_partitions,
    release_memory,
    slice_by_bytes,
)
from starwright.llm.tokenizing import task_encoder
from starwright.operators.ranking import with_running_sum
from starwright.storage.files import Folder
from starwright.storage.scratch import temporary_table

_INDEX_SCHEMA = "file string, documents long, tokens long, start long"
_BYTES_AT_ONCE = 1 << 22
_ID_BATCH_SIZE = 1 << 19


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    file_tokens: int = 1 << 27,
) -> DataFrame:
    """Tokenise each text in full, append `end_id`, and write the ids to a new or empty folder.

    `tokenizer_file` is a local JSON file for the `tokenizers` library. The tokenizer adds no
    special tokens, but recognises those in the text. A file is closed on reaching `file_tokens`.

    Documents are sorted by ascending `doc_id`, nulls last, with ties broken by a hash of the text.
    Null or empty text encodes as just `end_id`. Duplicate rows are preserved, other columns are
    ignored, and empty input writes no token files. Returns the index, with columns `file`,
    `documents`, `tokens` and `start`.
    """
    if not 0 <= end_id < 1 << 31:
        raise ValueError("end_id must be from 0 to 2 ** 31 - 1")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    bit_width = max(
        1, end_id, *Tokenizer.from_str(definition).get_vocab().values()
    ).bit_length()
    uri = require_empty_folder(docs.sparkSession, path).uri

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], _BYTES_AT_ONCE):
                ids, ends = task_encoder(definition).encode(batch["text"][rows])
                ids_and_ends = np.insert(ids, ends, end_id), ends + np.arange(
                    1, len(ends) + 1
                )
                release_memory()
                yield batch["doc_id"][rows], *ids_and_ends

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        chunks = encode_batches(batches)
        for file_idx, first_chunk in enumerate(chunks):
            file_name = task_file_name(file_idx, ".tokens")
            with create_file(uri, file_name) as stream:
                writer = PackedWriter(stream, bit_width)
                for chunk in chain([first_chunk], chunks):
                    writer.add(*chunk)
                    if writer.tokens >= file_tokens:
                        break
                writer.finish()
            yield [file_name], [writer.documents], [writer.tokens]

    # The input partition id is the last sort key, so even identical rows can span partitions.
    df = docs.select(
        col("doc_id").cast("long"), "text", spark_partition_id().alias("origin")
    )
    df = df.orderBy(asc_nulls_last("doc_id"), xxhash64("text"), "origin").drop("origin")
    file_stats = map_partitions(
        df, write_partition, "file string, documents long, tokens long"
    )
    with temporary_table(file_stats) as files:
        index = with_running_sum(files, "tokens", ["file"])
        index = index.selectExpr(
            "file", "documents", "tokens", "running_sum - tokens AS start"
        )
        index.write.parquet(f"{path}/index")
    return read_token_index(docs.sparkSession, path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the file index of a folder written by `write_token_files`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read each stored document's `doc_id`, global `start` offset, `n_tokens` and `ids`.

    `ids` is an array, or binary little-endian unsigned 32-bit integers if `as_bytes` is set.
    """
    uri = Folder(spark, path).uri

    def read_files(files: pa.RecordBatch) -> Iterator[tuple]:
        for entry in files.to_pylist():
            with open_file(uri, entry["file"]) as file:
                reader = PackedReader(file)
                _, batch_starts = np.unique(
                    reader.bounds[:-1] // _ID_BATCH_SIZE, return_index=True
                )
                for low, high in pairwise([*batch_starts, len(reader.doc_ids)]):
                    bounds = reader.bounds[low : high + 1]
                    ids = _split_ids_by_document(
                        reader.ids(bounds[0], bounds[-1]), bounds, as_bytes
                    )
                    starts = entry["start"] + bounds[:-1]
                    yield reader.doc_ids[low:high], starts, np.diff(bounds), ids

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return map_batches(
        repartition_by_file(read_token_index(spark, path)), read_files, schema
    )


def _split_ids_by_document(
    ids: np.ndarray, bounds: np.ndarray, as_bytes: bool
) -> pa.Array:
    offsets = (bounds - bounds[0]).astype(np.int32)
    if not as_bytes:
        return pa.ListArray.from_arrays(offsets, ids.view("<i4"))
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
