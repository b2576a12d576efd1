"""The full load: all eleven steps, resumable after a failure and published as one release."""

from collections.abc import Collection, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starwright.functions.numbers import sum_or_zero
from starwright.model.schema import TABLES
from starwright.model.warehouse import Warehouse
from starwright.operators.constraints import measure_constraints
from starwright.operators.stacking import union_labelled
from starwright.plans.landing import stage_sources
from starwright.plans.load_order import STEPS, run_in_dependency_order, run_step
from starwright.sources.databases import DatabaseTable
from starwright.sources.tables import RAW_COLUMNS, Inputs
from starwright.storage.store import Store

_QUANTITY_COLUMNS = {"fact_sales": "units", "fact_inventory": "stock_quantity"}


class LoadAttempt:
    """A single attempt at the load identified by `load_id`, resuming from earlier attempts.

    Each completed step records its output directories in a journal under `_loads/<load_id>`.
    A retry reuses that output, including its keys, and ignores output from incomplete steps.
    The load is not visible to readers until it completes. Inputs must not change between attempts.
    """

    def __init__(
        self, inputs: Inputs, warehouse: Warehouse, load_id: str | None = None
    ) -> None:
        self.inputs = inputs
        self.warehouse = warehouse
        self._journal = warehouse.folder / f"_loads/{load_id or uuid4().hex}"
        record_names = self._journal.records()
        self._is_published = "published" in record_names
        self.finished = {
            name: self._journal.read_record(name)
            for name in record_names
            if name in STEPS
        }
        self.number = 1 + max(
            (record["attempt"] for record in self.finished.values()), default=0
        )
        if not self._is_published:
            for name, record in self.finished.items():
                warehouse.forget(name)
                warehouse.tables.update(record["tables"])

    def run(self, names: Collection[str]) -> None:
        """Run the given steps, skipping any that have already completed."""
        run_in_dependency_order(
            self.warehouse.spark, set(names) - set(self.finished), self._finish
        )

    def complete(self) -> Warehouse:
        """Run all remaining steps and publish. No-op if the load is already published."""
        if not self._is_published:
            self.run(STEPS)
            self.warehouse.publish()
            self._journal.add_record("published", {"release": self.warehouse.release})
            self._is_published = True
        return self.warehouse

    def _finish(self, name: str) -> None:
        run_step(self.inputs, self.warehouse, name)
        record = {"attempt": self.number, "tables": self.warehouse.family(name)}
        self._journal.add_record(name, record)
        self.finished[name] = record


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_id: str | None = None,
    repeated_ids: str | None = None,
) -> DataFrame:
    """Fully refresh the star schema from the staging tables and return a summary of each table.

    Pass a `load_id`, such as the business date, so that a rerun can resume the load.
    Duplicate ids in a dimension fan out fact rows unless `repeated_ids` is 'first' or 'error'.
    """
    warehouse = Warehouse(spark, warehouse_dir, repeated_ids=repeated_ids)
    LoadAttempt(Inputs(spark, source_dir), warehouse, load_id).complete()
    checks = warehouse.checks
    if checks is None:
        tables = {spec: warehouse.read(name) for name, spec in TABLES.items()}
        checks = measure_constraints(tables, tables)
    quantity_totals = {
        name: warehouse.read(name).agg(sum_or_zero(column).alias("quantity_total"))
        for name, column in _QUANTITY_COLUMNS.items()
    }
    return checks.join(
        union_labelled("table_name", quantity_totals), "table_name", "left"
    ).select(
        "table_name",
        "row_count",
        "distinct_keys",
        "orphan_rows",
        "unknown_rows",
        "quantity_total",
    )


def simulate_load_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate failure recovery by interrupting and resuming a load in a scratch warehouse.

    The first attempt stops at the worst-case point: `invoice_totals` is written but not journaled.
    Returns the attempt that completed each step and the final row count of its table.
    """
    inputs = Inputs(spark, source_dir)
    first_attempt = LoadAttempt(inputs, Warehouse(spark), "rehearsal")
    first_attempt.run(
        [*(name for name in STEPS if name.startswith("dim_")), "priced_lines"]
    )
    run_step(inputs, first_attempt.warehouse, "invoice_totals")

    retry = LoadAttempt(
        inputs, Warehouse(spark, first_attempt.warehouse.location), "rehearsal"
    )
    warehouse = retry.complete()
    step_summaries = {
        name: warehouse.read(name).agg(
            lit(record["attempt"]).alias("attempt"), count("*").alias("row_count")
        )
        for name, record in retry.finished.items()
    }
    return union_labelled("table_name", step_summaries)


def load_warehouse_from_sources(
    spark: SparkSession,
    source_dir: str,
    staging_dir: str | None = None,
    warehouse_dir: str | None = None,
    deliveries_dir: str | None = None,
    charset: str = "UTF-8",
    databases: Sequence[DatabaseTable] = (),
) -> DataFrame:
    """Ingest files and billing extracts into staging, then load the warehouse from staging.

    Files can be read from `deliveries_dir` (one subdirectory per feed) and sales from `databases`;
    see `stage_sources`. Returns the row count of every staging and warehouse table.
    """
    staging = Store(spark, staging_dir)
    stage_sources(
        Inputs(spark, source_dir), staging, deliveries_dir, charset, databases
    )
    warehouse = Warehouse(spark, warehouse_dir)
    LoadAttempt(Inputs(spark, staging.location), warehouse).complete()
    counts_by_layer = {
        "staging": staging.row_counts(RAW_COLUMNS),
        "warehouse": warehouse.row_counts(TABLES),
    }
    return union_labelled("layer", counts_by_layer)
