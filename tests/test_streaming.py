"""Tests for streaming jobs across micro-batches, restarts and failures."""

import pytest
from pyspark.errors import StreamingQueryException
from starwright.model.warehouse import Warehouse
from starwright.plans.tables import dim_product
from starwright.sources.tables import SCHEMAS
from starwright.streaming import batches, stock
from starwright.streaming.batches import read_folder_stream
from tests.samples import SMALL_BUSINESS
from tests.support import (
    assert_same_rows,
    delivery,
    query,
    rows,
    make_stock_file,
    table,
)


class StreamHarness:
    """Writes input rows for a streaming job and restarts the job after each write."""

    def __init__(self, spark, base_dir, table_name, start):
        self.spark = spark
        self.table_name = table_name
        self.start = start
        self.inbox = str(base_dir / "inbox")
        self.location = str(base_dir / "warehouse")

    def deliver(self, *records) -> Warehouse:
        batch_df = table(self.spark, SCHEMAS[self.table_name], records)
        batch_df.write.mode("append").parquet(self.inbox)
        stream_df = read_folder_stream(self.spark, self.table_name, self.inbox)
        self.start(stream_df, self.location).awaitTermination()
        return Warehouse(self.spark, self.location)


@pytest.fixture(params=["before publishing", "after publishing"])
def deliver_and_crash(request, monkeypatch):
    """Return a helper that delivers rows and fails the job before Spark commits the batch."""
    original_publish = Warehouse.publish

    def fail_publish(warehouse):
        if request.param == "after publishing":
            original_publish(warehouse)
        raise ConnectionError("lost the cluster")

    def deliver(harness, *records):
        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, "publish", fail_publish)
            with pytest.raises(StreamingQueryException, match="lost the cluster"):
                harness.deliver(*records)

    return deliver


def sale(day: str, units: int, product: str = "P1") -> tuple:
    return "I1", day, "C1", None, product, str(units), None


def test_late_stock_reading_does_not_overwrite_newer_reading(
    spark, tmp_path, deliver_and_crash
):
    harness = StreamHarness(spark, tmp_path, "raw_stock", stock.start_stock_levels)
    deliver_and_crash(
        harness, ("1/2/2003 01:00:00 p.m.", "P1", "7"), ("1/2/2003", "P2", "7")
    )
    warehouse = harness.deliver(
        ("1/2/2003 12:00:00 p.m.", "p1", "1"), ("1/2/2003 12:00:00 a.m.", "P2", "6")
    )
    assert rows(stock.latest_stock(warehouse).read()) == [
        ("P1", "2003-01-02 13:00:00", 7, 2),
        ("P2", "2003-01-02 00:00:00", 6, 2),
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_deduplicates_files_by_content(spark, small_dir, tmp_path, deliver_and_crash):
    harness = StreamHarness(spark, tmp_path, "inbound_files", stock.start_stock_intake)
    dim_product(spark, small_dir, harness.location)
    content = make_stock_file("9/1/2009;P1;5", "9/1/2009;P1;five")
    deliver_and_crash(
        harness, delivery("a", "stock", content), delivery("b", "stock", content)
    )
    warehouse = harness.deliver(
        delivery("c", "stock", content),
        delivery("a", "stock", make_stock_file("9/1/2009;P1;5")),
    )
    fact_df = warehouse.read("fact_inventory")
    assert rows(fact_df.select("inventory_key", "stock_quantity")) == [(1, 5), (2, 5)]
    assert rows(warehouse.read(stock.REJECTED_LINES).select("file_name", "reason")) == [
        ("a", "unreadable quantity"),
    ]
    assert warehouse.read(stock.LOADED_DELIVERIES).count() == 2


@pytest.mark.parametrize(
    "job",
    [
        stock.stream_latest_stock,
        stock.stream_stock_files,
    ],
)
def test_backfill_processes_new_source_records(
    spark, business_with, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(batches, "_INSTALMENTS", 1)
    initial = {
        "raw_sales": SMALL_BUSINESS["raw_sales"],
        "raw_stock": SMALL_BUSINESS["raw_stock"],
        "inbound_files": [
            delivery("a", "stock", make_stock_file("9/9/2009;P1;5"), day=9)
        ],
    }
    late = {
        "raw_sales": sale("2006-02-01", 3),
        "raw_stock": ("01/01/2002", "P1", "1"),
        "inbound_files": delivery("b", "stock", make_stock_file("9/1/2009;P1;6")),
    }
    duplicates = {name: records[0] for name, records in initial.items()}
    duplicates["inbound_files"] = (
        "file names are unique",
        *duplicates["inbound_files"][1:],
    )
    updated_dir = business_with(
        **{name: [*initial[name], duplicates[name], late[name]] for name in initial}
    )
    before = rows(job(spark, business_with(**initial), str(tmp_path)))
    after = rows(job(spark, updated_dir, str(tmp_path)))
    assert after != before
    assert_same_rows(
        after, query(updated_dir, f"SELECT * FROM {job.__name__}").fetchall()
    )


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    location = str(tmp_path / "warehouse")
    input_dir.mkdir()
    stream_df = read_folder_stream(spark, "raw_stock", str(input_dir))
    streaming_query = stock.start_stock_levels(
        stream_df, location, every="100 milliseconds"
    )
    try:
        for day in (1, 2):
            batch_df = table(
                spark, SCHEMAS["raw_stock"], [(f"1/{day}/2003", "P1", str(day))]
            )
            batch_df.write.mode("append").parquet(str(input_dir))
            streaming_query.processAllAvailable()
            levels_df = stock.latest_stock(Warehouse(spark, location)).read()
            assert rows(levels_df.select("stock_quantity", "readings")) == [(day, day)]
    finally:
        streaming_query.stop()
