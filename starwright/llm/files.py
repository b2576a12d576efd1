"""Helpers for binary files that tasks write directly to shared storage.

Each task attempt uses unique file names and records them in an index that Spark commits. Readers
rely on that index, so orphaned files from failed or duplicate attempts are never read.
"""

from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from starwright.storage.files import Folder


def require_empty_folder(spark: SparkSession, path: str) -> Folder:
    """Return the output folder, raising `FileExistsError` if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    return folder


def task_file_name(sequence: int, suffix: str) -> str:
    """Build a file name unique to this task attempt. Names sort by partition, then `sequence`."""
    context = TaskContext.get()
    return f"part-{context.partitionId():08d}-{sequence:06d}-{context.taskAttemptId()}{suffix}"


def create_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a new file for writing."""
    fs, path = FileSystem.from_uri(folder_uri)
    fs.create_dir(path)
    return fs.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    fs, path = FileSystem.from_uri(f"{folder_uri}/{quote(name)}")
    return fs.open_input_file(path)


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a one-row-per-file DataFrame by `file` into as many partitions as files."""
    return files.repartition(max(files.count(), 1), "file")
