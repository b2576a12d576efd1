"""Merge-on-read tables with one row per key, for frequent upserts and infrequent full scans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, row_number

from starwright.storage.store import Store

# Compaction threshold: each revision slows down reads, but compaction rewrites the whole table.
MAX_REVISIONS = 32


class KeyedTable:
    """A stored table whose upsert cost scales with the changed rows rather than the table size.

    Corrections span the full history, so rewriting the affected partitions would rewrite the
    whole table. Changed rows are appended as a new revision instead. Reads return the latest
    revision of each key, and revisions are periodically compacted into the base table.
    """

    def __init__(self, store: Store, name: str, *key: str) -> None:
        self._store = store
        self._name = name
        self._key = list(key)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        base_folder, *revision_folders = self._folders()
        df = self._store.read(self._name, [base_folder])
        if revision_folders:
            changes_df = self._store.read(self._name, revision_folders)
            window = Window.partitionBy(*self._key).orderBy(desc("_revision"))
            latest_df = changes_df.withColumn("_age", row_number().over(window)).filter(
                "_age = 1"
            )
            unchanged_df = df.join(changes_df.select(*self._key), self._key, "anti")
            df = unchanged_df.unionByName(latest_df.drop("_age"))
        return df.drop("_revision")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. Keys must be unique and non-null."""
        self._store.replace(self._name, df.withColumn("_revision", lit(0)))

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys in `df` must be unique and non-null."""
        revision = len(self._folders()) if self._name in self._store else 0
        self._store.append(self._name, df.withColumn("_revision", lit(revision)))
        if revision >= MAX_REVISIONS:
            self.compact()

    def compact(self) -> None:
        """Merge all revisions into the base table."""
        self.replace(self.read())

    def _folders(self) -> list[str]:
        return self._store.tables[self._name]["folders"]
