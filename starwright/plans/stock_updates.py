"""Incremental loading of inbound stock files into the inventory fact table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, sha2, when

from starwright.functions.numbers import sum_or_zero
from starwright.model.facts import build_inventory_candidates, stock_rejection_reason
from starwright.model.schema import FACT_INVENTORY
from starwright.model.typed import parse_stock_counts
from starwright.model.warehouse import Warehouse
from starwright.operators.keys import get_max_key
from starwright.operators.lookups import Lookup
from starwright.operators.stacking import union_all
from starwright.plans.fact_layout import (
    INVENTORY_PARTITIONS,
    prepare_inventory_for_storage,
    numbered,
)
from starwright.plans.load_order import INVENTORY_DIMENSIONS, load_missing_tables
from starwright.session import run_concurrently
from starwright.sources.feeds import STOCK
from starwright.sources.tables import RAW_COLUMNS, Inputs
from starwright.storage.scratch import checkpoint, temporary_table

UNLISTED_PRODUCT = "unlisted product"

# These tables track appends to the fact table, so a full reload of the fact discards them.
FILE_VERDICTS = "fact_inventory.file_verdicts"
FILE_VIOLATIONS = "fact_inventory.file_violations"
LOADED_DELIVERIES = "fact_inventory.loaded_deliveries"


class StockFileLoader:
    """Validates stock files against the warehouse's products and calendar, and loads them."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._products = warehouse.product_lookup()
        counts = self._products.table.groupBy("product_id").count()
        self._listings = Lookup(
            counts.withColumnRenamed("count", "catalogue_rows"), "product_id"
        )

    def examine(self, inbound_files: DataFrame) -> DataFrame:
        """Parse and validate each line, adding `catalogue_rows` and any rejection `reason`."""
        lines = self._listings.join(
            parse_stock_counts(STOCK.decode(inbound_files)), "left"
        )
        unlisted_reason = when(col("catalogue_rows").isNull(), UNLISTED_PRODUCT)
        reason = coalesce(
            "reason", unlisted_reason, stock_rejection_reason(self._warehouse.calendar)
        )
        return lines.select(
            "file_name",
            *RAW_COLUMNS["raw_stock"],
            "line",
            "catalogue_rows",
            reason.alias("reason")
        )

    def append(self, lines: DataFrame) -> None:
        """Append the valid lines from `examine` to the fact table, continuing its key sequence."""
        warehouse = self._warehouse
        name = FACT_INVENTORY.name
        valid_lines = lines.filter(col("reason").isNull()).select(
            *RAW_COLUMNS["raw_stock"]
        )
        candidates = build_inventory_candidates(
            valid_lines, self._products, warehouse.calendar
        )
        max_key = 0
        if name in warehouse:
            max_key = get_max_key(warehouse.read_last_write(name), FACT_INVENTORY.key)
        with numbered(candidates, FACT_INVENTORY, max_key) as rows:
            warehouse.accumulate(
                name, prepare_inventory_for_storage(rows.accepted), INVENTORY_PARTITIONS
            )


def with_digest(files: DataFrame) -> DataFrame:
    """Add a `digest` column with the SHA-256 hash of each file's content."""
    return files.withColumn("digest", sha2("content", 256))


def build_delivery_records(files: DataFrame, streamed: bool) -> DataFrame:
    """Build `LOADED_DELIVERIES` rows, which track loaded files across batch and streaming loads."""
    return files.select(
        "digest", "file_name", "delivered_at", lit(streamed).alias("streamed")
    )


def validate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate line validation results per file, rejecting any file with an invalid line.

    Lines for unlisted products are dropped, as in a full load, and do not cause file rejection.
    """
    reason = col("reason")
    entries = union_all(
        [lines.withColumn("is_line", lit(True)), files.select("file_name")]
    )
    bad_line_count = count_if(reason != UNLISTED_PRODUCT)
    valid_row_count = sum_or_zero(when(reason.isNull(), col("catalogue_rows")))
    return entries.groupBy("file_name").agg(
        when(bad_line_count > 0, "refused").otherwise("loaded").alias("status"),
        count("is_line").alias("line_count"),
        count_if(reason == UNLISTED_PRODUCT).alias("unlisted_lines"),
        bad_line_count.alias("bad_lines"),
        when(bad_line_count > 0, 0).otherwise(valid_row_count).alias("loaded_rows"),
    )


def load_files_atomically(warehouse: Warehouse, inbound_files: DataFrame) -> DataFrame:
    """Load each stock file atomically and return the cumulative per-file validation results.

    Previously loaded files are skipped by name; previously rejected files are revalidated.
    Content already loaded by the stock stream is validated and reported, but not loaded again.
    """
    files = with_digest(STOCK.files(inbound_files))
    previous_results = []
    if FILE_VERDICTS in warehouse:
        loaded_files = warehouse.read(FILE_VERDICTS).filter("status = 'loaded'")
        files = files.join(loaded_files, "file_name", "anti")
        previous_results = [loaded_files]
    loader = StockFileLoader(warehouse)
    with warehouse, temporary_table(loader.examine(files)) as lines:
        results = checkpoint(validate_files(files, lines))
        valid_files = results.filter("status = 'loaded'")
        new_files = build_delivery_records(files, streamed=False).join(
            valid_files, "file_name", "semi"
        )
        if LOADED_DELIVERIES in warehouse:
            new_files = new_files.join(
                warehouse.read(LOADED_DELIVERIES).filter("streamed"), "digest", "anti"
            )
        accepted_files = Lookup(new_files, "file_name")
        violations = lines.filter(col("reason") != UNLISTED_PRODUCT)
        run_concurrently(
            warehouse.spark,
            partial(loader.append, accepted_files.join(lines, "semi")),
            partial(warehouse.accumulate, LOADED_DELIVERIES, accepted_files.table),
            partial(warehouse.replace, FILE_VIOLATIONS, violations),
            partial(
                warehouse.replace,
                FILE_VERDICTS,
                union_all([*previous_results, results]),
            ),
        )
    return warehouse.read(FILE_VERDICTS)


def load_validated_inventory(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append inbound stock files to the inventory fact, rejecting any with an invalid line."""
    inputs = Inputs(spark, source_dir)
    warehouse = load_missing_tables(
        inputs, Warehouse(spark, warehouse_dir), *INVENTORY_DIMENSIONS
    )
    return load_files_atomically(warehouse, inputs["inbound_files"])
