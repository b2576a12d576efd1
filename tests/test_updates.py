"""Incremental warehouse updates: stored changes, unaffected rows and idempotent reruns."""

import pytest

from starwright.model.warehouse import Warehouse
from starwright.plans.customer_updates import (
    merge_customer_updates,
    rekey_late_customers,
)
from starwright.plans.publishing import publish_staging_views
from starwright.plans.stock_updates import FILE_VIOLATIONS, load_validated_inventory
from starwright.plans.tables import fact_inventory, fact_sales
from starwright.streaming.stock import stream_stock_files
from tests.samples import SMALL_BUSINESS, make_extract_row
from tests.support import (
    assert_same_rows,
    make_customer_file,
    delivery,
    rows,
    make_stock_file,
)


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "warehouse")


def make_customer(
    customer_id: str, name: str | None, city: str = "Austin"
) -> dict[str, str | None]:
    return {"customer_id": customer_id, "full_name": name, "city": city, "state": "TX"}


FIRST_EXTRACT = [
    make_extract_row(1, 1, "i2 ", "2007-01-01", "P1", 20),
    make_extract_row(2, 1, "I3", "2009-06-30", "P2", 100),
    make_extract_row(3, 1, "I5", "2009-06-01", "P1", 1),
]
SECOND_EXTRACT = [
    make_extract_row(4, 2, "I2", "2007-01-01", "P1", 4),
    make_extract_row(5, 2, "I3", "2001-01-01", "P2", 100),
    make_extract_row(6, 2, "I5", "2009-06-01", "P1", 1),
    make_extract_row(7, 2, "I5", "2009-06-01", "P1", 1),
]


def test_merge_preserves_surrogate_keys_and_ignores_stale_updates(
    spark, business_with, location
):
    def merge_files(*files) -> list[tuple]:
        merged = merge_customer_updates(
            spark, business_with(inbound_files=files), location
        )
        return rows(
            merged.select(
                "customer_id", "customer_key", "action", "full_name", "region"
            )
        )

    newer_files = [
        delivery(
            "a",
            "retail",
            make_customer_file(make_customer("C1", "Loses the tie")),
            day=2,
        ),
        delivery(
            "b",
            "retail",
            make_customer_file(
                make_customer("c1", "Ana Moved"), make_customer("B1", "New")
            ),
            day=2,
        ),
        delivery("c", "retail", make_customer_file(make_customer("C1", None)), day=3),
    ]
    older_file = delivery(
        "z",
        "retail",
        make_customer_file(
            make_customer("C1", "Stale"), make_customer("A1", "Late", "Atlantis")
        ),
    )
    unchanged_rows = [
        ("C2", 2, "unchanged", "Bo Li", "Unknown"),
        ("W1", 3, "unchanged", "Acme LLC", "South"),
    ]
    assert merge_files(*newer_files) == [
        ("B1", 4, "inserted", "New", "South"),
        ("C1", 1, "updated", "Ana Moved", "South"),
        *unchanged_rows,
    ]
    assert merge_files(older_file) == [
        ("A1", 5, "inserted", "Late", "Unknown"),
        ("B1", 4, "unchanged", "New", "South"),
        ("C1", 1, "unchanged", "Ana Moved", "South"),
        *unchanged_rows,
    ]


def test_rekey_updates_only_customer_and_geo_keys_of_late_customers(
    spark, business_with, location
):
    unmatched_sales = [
        ("I5", "2008-01-01", customer_id, "E1", "P1", "1", None)
        for customer_id in ("C9", None)
    ]
    source = business_with(
        raw_sales=SMALL_BUSINESS["raw_sales"] + unmatched_sales,
        inbound_files=[
            delivery(
                "late", "retail", make_customer_file(make_customer("c8", "Late Buyer"))
            )
        ],
    )
    fact_sales(spark, source, location)
    before = Warehouse(spark, location).read("fact_sales")

    assert [row[:4] for row in rows(rekey_late_customers(spark, source, location))] == [
        ("C8", "Minorista", "South", 1),
    ]
    assert rows(rekey_late_customers(spark, source, location)) == []

    after = Warehouse(spark, location).read("fact_sales")
    key_cols = ["customer_key", "sale_geo_key"]
    metadata_cols = ["unlisted_customer_id", "partition_customer"]
    assert_same_rows(
        after.drop(*key_cols, *metadata_cols), before.drop(*key_cols, *metadata_cols)
    )
    assert rows(after.exceptAll(before).select("invoice_id", *key_cols)) == [
        ("I4", 4, 1)
    ]
    assert {path for path in before.inputFiles() if "=listed" in path} < set(
        after.inputFiles()
    )


def test_stock_files_load_atomically_and_exactly_once(
    spark, business_with, small_dir, location
):
    def load_files(second_line: str) -> dict[str, str]:
        files = [
            delivery(
                "good", "stock", make_stock_file("9/1/2009;p1;5", "nonsense;P9;x")
            ),
            delivery(
                "fixed later", "stock", make_stock_file("9/1/2009;P2;6", second_line)
            ),
        ]
        statuses = load_validated_inventory(
            spark, business_with(inbound_files=files), location
        )
        return dict(rows(statuses.select("file_name", "status")))

    def read_rows(table_name: str, *columns: str) -> list[tuple]:
        return rows(Warehouse(spark, location).read(table_name).select(*columns))

    fact_inventory(spark, small_dir, location)
    assert load_files("9/31/2009;P2;7") == {"good": "loaded", "fixed later": "refused"}
    assert read_rows("fact_inventory", "inventory_key", "stock_quantity") == [
        (1, 40),
        (2, 25),
        (3, 5),
    ]
    assert read_rows(FILE_VIOLATIONS, "file_name", "reason") == [
        ("fixed later", "unreadable day")
    ]

    assert load_files("9/30/2009;P2;7") == {"good": "loaded", "fixed later": "loaded"}
    assert read_rows("fact_inventory", "inventory_key", "stock_quantity")[2:] == [
        (3, 5),
        (4, 6),
        (5, 7),
    ]


def test_stock_file_loads_once_across_batch_and_streaming_loaders(
    spark, business_with, location
):
    files = [
        delivery(name, "stock", make_stock_file(f"9/1/2009;P1;{name}")) for name in "12"
    ]
    load_validated_inventory(spark, business_with(inbound_files=files[:1]), location)
    source = business_with(inbound_files=files)
    stream_stock_files(spark, source, location)
    assert (
        rows(load_validated_inventory(spark, source, location).select("status"))
        == [("loaded",)] * 2
    )
    fact = Warehouse(spark, location).read("fact_inventory")
    assert rows(fact.select("inventory_key", "stock_quantity")) == [(1, 1), (2, 2)]
