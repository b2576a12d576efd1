"""A directory of Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder in place exposes partial writes to readers and loses the old data if
the job fails. Instead, every write goes to a new folder, and a small numbered release manifest
lists the folders that make up each table:

    <location>/<table>/write=<id>/[<partition column>=<value>/]part-*.parquet
    <location>/_releases/<number>.json

Files are never modified or deleted. `Store.unused_folders` lists the folders that a retention job
can delete.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import Any, TypedDict
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from starwright.operators.stacking import union_labelled
from starwright.session import run_concurrently
from starwright.storage.files import Folder
from starwright.storage.scratch import new_scratch_path

# Maximum number of write folders in an incrementally loaded table before it is compacted.
MAX_WRITES = 32

# Used unless the session sets a codec. It compresses ids much better than Spark's default.
_CODEC = "zstd"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"


class StoredTable(TypedDict):
    """A table's entry in a release manifest. Folder paths are relative to the table root."""

    schema: dict[str, Any]
    partition_by: list[str]
    folders: list[str]


class Store:
    """A snapshot of the latest release at a location, plus this instance's pending changes.

    Changes become visible to other readers on `publish`, which is called when a `with` block exits
    without an error. `notes` holds small metadata values, such as stream progress, that are
    committed with the tables. If no location is given, a new store is created in scratch space.
    """

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, location or new_scratch_path(spark, "store"))
        self.location = self.folder.path
        self._releases = self.folder / "_releases"
        release_ids = self._releases.records()
        manifest = self._releases.read_record(release_ids[-1]) if release_ids else {}
        self.release = int(release_ids[-1]) if release_ids else 0
        self.tables: dict[str, StoredTable] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def __enter__(self) -> "Store":
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *exc_info: object) -> None:
        if exc_type is None:
            self.publish()

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given folders."""
        if name not in self:
            raise LookupError(f"{self.location} holds no table {name}")
        table = self.tables[name]
        root = f"{self.location}/{name}"
        schema = StructType.fromJson(table["schema"])
        selected_folders = table["folders"] if folders is None else folders
        reader = self.spark.read.schema(schema).option("basePath", root)
        return reader.parquet(
            *(f"{root}/{folder}" for folder in selected_folders)
        ).drop("write")

    def read_last_write(self, name: str) -> DataFrame:
        """Read the rows from a table's most recent write."""
        folders = self.tables[name]["folders"]
        return self.read(
            name,
            [
                path
                for path in folders
                if _get_write_folder(path) == _get_write_folder(folders[-1])
            ],
        )

    def stored_bytes(self, name: str) -> int:
        """Return a table's size on disk, which is smaller than its size in memory."""
        return sum(
            (self.folder / name / path).size() for path in self.tables[name]["folders"]
        )

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """Return the row count of each named table."""
        counts = {
            name: self.read(name).agg(count("*").alias("row_count")) for name in names
        }
        return union_labelled("table_name", counts)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite a table with `df`."""
        self._write(name, df, partition_by, kept=[])

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.replace, *table) for table in tables.items())
        )

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a table. `partition_by` applies only when the table is created."""
        if name in self:
            self._extend(name, df, kept=self.tables[name]["folders"])
        else:
            self.replace(name, df, partition_by)

    def accumulate(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows, compacting them with the smallest earlier writes above `MAX_WRITES`.

        Merging small writes with each other means a row is rewritten only a few times.
        """
        self.append(name, df, partition_by)
        folders = self.tables[name]["folders"]
        writes = list(dict.fromkeys(map(_get_write_folder, folders)))
        if len(writes) > MAX_WRITES:
            by_size = sorted(
                writes[:-1], key=lambda write: (self.folder / name / write).size()
            )
            to_compact = {writes[-1], *by_size[: MAX_WRITES // 2]}
            compacted_df = self.read(
                name,
                [path for path in folders if _get_write_folder(path) in to_compact],
            )
            retained_folders = [
                path for path in folders if _get_write_folder(path) not in to_compact
            ]
            self._extend(name, compacted_df.hint("rebalance"), retained_folders)

    def replace_partition(
        self, name: str, partition: Mapping[str, Any], df: DataFrame
    ) -> None:
        """Overwrite the partitions matching the given values, leaving the others unchanged."""
        if not set(partition) <= set(self.tables[name]["partition_by"]):
            raise ValueError(f"{name} is not partitioned by {', '.join(partition)}")
        segments = {f"{column}={value}" for column, value in partition.items()}
        folders = self.tables[name]["folders"]
        self._extend(
            name, df, [path for path in folders if not segments <= set(path.split("/"))]
        )

    def family(self, name: str) -> dict[str, StoredTable]:
        """Return the metadata of a table and its auxiliary tables, named `<table>.<suffix>`."""
        tables = self.tables.copy()
        return {
            member: tables[member]
            for member in tables
            if member.partition(".")[0] == name
        }

    def forget(self, name: str) -> None:
        """Drop a table and its auxiliary tables from the next release."""
        for member in self.family(name):
            del self.tables[member]

    def publish(self) -> None:
        """Commit all changes atomically. Fails if another job has published in the meantime."""
        manifest = {"tables": self.tables, "notes": self.notes}
        self._releases.add_record(f"{self.release + 1:012d}", manifest)
        self.release += 1

    def unused_folders(self) -> list[str]:
        """List write folders not referenced by this release: superseded or never published."""
        referenced_writes = {
            (name, _get_write_folder(folder))
            for name, table in self.tables.items()
            for folder in table["folders"]
        }
        return [
            f"{self.location}/{name}/{write}"
            for name in self.folder.names()
            for write in (self.folder / name).names()
            if write.startswith("write=") and (name, write) not in referenced_writes
        ]

    def _extend(self, name: str, df: DataFrame, kept: list[str]) -> None:
        table = self.tables[name]
        schema = StructType.fromJson(table["schema"])
        self._write(
            name, df.select(*schema.names).to(schema), table["partition_by"], kept
        )

    def _write(
        self, name: str, df: DataFrame, partition_by: Sequence[str], kept: list[str]
    ) -> None:
        root = self.folder / name
        new_folders = [f"write={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"]
        compressed_writer(df).partitionBy(*partition_by).parquet(
            f"{root.path}/{new_folders[0]}"
        )
        for column in partition_by:
            new_folders = [
                f"{folder}/{entry}"
                for folder in new_folders
                for entry in (root / folder).names()
                if entry.startswith(f"{column}=")
            ]
        self.tables[name] = StoredTable(
            schema=df.schema.toNullable().jsonValue(),
            partition_by=list(partition_by),
            folders=kept + new_folders,
        )


def compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer configured with the compression codec for persistent Parquet files."""
    return df.write.option(
        "compression", df.sparkSession.conf.get(_CODEC_SETTING, _CODEC)
    )


def _get_write_folder(folder: str) -> str:
    return folder.partition("/")[0]
