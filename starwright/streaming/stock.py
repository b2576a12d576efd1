"""Streaming jobs that ingest stock counts and stock files.

Each `start_...` function takes a streaming DataFrame. The corresponding `stream_...` function
backfills that job from the staged table and returns the result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from starwright.functions.dates import read_us_moment
from starwright.functions.text import is_not_blank
from starwright.model.typed import parse_stock_counts
from starwright.model.warehouse import Warehouse
from starwright.operators.ranking import top_k
from starwright.plans.load_order import INVENTORY_DIMENSIONS, load_missing_tables
from starwright.plans.stock_updates import (
    LOADED_DELIVERIES,
    StockFileLoader,
    build_delivery_records,
    with_digest,
)
from starwright.session import run_concurrently
from starwright.sources.feeds import STOCK
from starwright.sources.tables import Inputs
from starwright.star.stored import StoredStar
from starwright.storage.keyed import KeyedTable
from starwright.storage.scratch import temporary_table
from starwright.streaming.batches import backfill, start_stream

REJECTED_LINES = "fact_inventory.rejected_lines"


def latest_stock(warehouse: Warehouse) -> KeyedTable:
    """Return the table that `start_stock_levels` upserts into."""
    return KeyedTable(warehouse, "latest_stock", "product_id")


def start_stock_levels(
    raw_stock: DataFrame, warehouse_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each product's latest stock level, breaking ties by the lowest quantity.

    Counts are ordered by event time, so a late-arriving older count never overwrites a newer one.
    """
    counts_df = (
        parse_stock_counts(raw_stock)
        .filter(is_not_blank("product_id"))
        .dropna(subset=["stock_date", "stock_quantity"])
    )
    sort_key = struct(
        read_us_moment("stock_time").alias("counted_at"),
        (-col("stock_quantity").cast("bigint")).alias("lowest_first"),
        "stock_quantity",
    )
    latest_df = counts_df.groupBy("product_id").agg(
        F.max(sort_key).alias("latest"), count("*").alias("readings")
    )
    levels_df = latest_df.select(
        "product_id", "latest.counted_at", "latest.stock_quantity", "readings"
    )

    def upsert(updates_df: DataFrame, warehouse: Warehouse) -> None:
        latest_stock(warehouse).upsert(updates_df)

    return start_stream("stock_levels", levels_df, warehouse_dir, upsert, every)


def stream_latest_stock(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each product's current stock from the staged counts, read as an unordered stream."""
    warehouse = backfill(
        Inputs(spark, source_dir), "raw_stock", start_stock_levels, warehouse_dir
    )
    return latest_stock(warehouse).read()


def load_new_deliveries(inbound_files: DataFrame, warehouse: Warehouse) -> None:
    """Append stock files not yet ingested by any loader, deduplicating by content hash, not name.

    Invalid lines are quarantined with a rejection reason; the rest of the file still loads.
    """
    files_df = with_digest(STOCK.files(inbound_files))
    deliveries_df = top_k(
        files_df, ["digest"], ["delivered_at", "file_name"], k=1, rank="copy"
    )
    if LOADED_DELIVERIES in warehouse:
        deliveries_df = deliveries_df.join(
            warehouse.read(LOADED_DELIVERIES), "digest", "anti"
        )
    loader = StockFileLoader(warehouse)
    with temporary_table(deliveries_df) as new_files_df:
        lines_df = loader.examine(new_files_df)
        run_concurrently(
            warehouse.spark,
            partial(loader.append, lines_df),
            partial(
                warehouse.accumulate,
                REJECTED_LINES,
                lines_df.filter("reason IS NOT NULL"),
            ),
            partial(
                warehouse.accumulate,
                LOADED_DELIVERIES,
                build_delivery_records(new_files_df, streamed=True),
            ),
        )


def start_stock_intake(
    inbound_files: DataFrame, warehouse_dir: str, every: str | None = None
) -> StreamingQuery:
    """Stream stock files into the inventory fact table. Products must already be loaded."""
    return start_stream(
        "stock_intake", inbound_files, warehouse_dir, load_new_deliveries, every
    )


def stream_stock_files(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the inventory fact table from raw stock files, loading each file exactly once."""
    inputs = Inputs(spark, source_dir)
    location = load_missing_tables(
        inputs, Warehouse(spark, warehouse_dir), *INVENTORY_DIMENSIONS
    ).location
    warehouse = backfill(inputs, "inbound_files", start_stock_intake, location)
    return StoredStar(warehouse).inventory("date_key", "product_id", "stock_quantity")
