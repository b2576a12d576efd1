"""Helpers for running vectorised Python over Arrow batches with bounded memory.

Tasks process slices of a few hundred kilobytes. A longer text gets its own slice, so a task's
memory use scales with the longest text rather than the partition size.
"""

import ctypes
import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from starwright.storage.files import Folder
from starwright.storage.scratch import new_scratch_path

# Small enough that the arrays derived from a slice fit in the CPU cache.
SLICE_BYTES = 1 << 18

# Only glibc provides malloc_trim, and only glibc retains freed memory without it.
_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)

_ship_lock = threading.Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most `max_bytes`. A longer text gets its own slice."""
    offsets = np.r_[0, np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 16)]
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, replacing nulls with empty strings."""
    return [text or "" for text in texts.to_pylist()]


def release_memory() -> None:
    """Release freed memory to the OS. Workers outlive their tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if _trim_heap:
        _trim_heap(ctypes.c_size_t(0))


def map_texts(
    text: Column | str, func: Callable[[list[str]], Sequence], return_type: str
) -> Column:
    """Apply `func` to batches of texts as an Arrow UDF. It must return one value per text."""
    ship_library(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(to_python_strings(texts[rows])), arrow_type)
            for rows in slice_by_bytes(texts)
        ]
        release_memory()
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(process_texts, spark_type)(text)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. It must yield the columns of each output batch."""
    ship_library(df.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        release_memory()

    return df.mapInArrow(process_batches, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow batch. It must yield the columns of each output batch."""
    return map_partitions(
        df,
        lambda batches: (columns for batch in batches for columns in func(batch)),
        schema,
    )


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, unless it was already loaded from a zip file."""
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        folder = Folder(spark, new_scratch_path(spark, "code"))
        folder.add_file("starwright-tasks.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/starwright-tasks.zip")
        _shipped_contexts.add(spark.sparkContext)
