"""Tests for store releases, keyed tables, scratch storage and warehouse constraints."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from starwright.model.warehouse import ConstraintViolation, Warehouse
from starwright.plans import tables
from starwright.storage import keyed
from starwright.storage import store as stores
from starwright.storage.keyed import KeyedTable
from starwright.storage.scratch import (
    releasing_scratch,
    scratch_root,
    materialize_to_parquet,
    temporary_table,
)
from starwright.storage.store import Store
from tests.support import rows, table


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "a store")


def test_changes_are_published_atomically(spark, location):
    with Store(spark, location) as store:
        store.replace_all({"a": spark.range(1), "b": spark.range(1)})
        assert "a" not in Store(spark, location)
    snapshot_df = Store(spark, location).read("a")

    with pytest.raises(Exception, match="disk on fire"), Store(
        spark, location
    ) as store:
        store.replace("a", spark.range(2))
        store.replace(
            "b", spark.range(2).select(raise_error("disk on fire").cast("int"))
        )
    assert Store(spark, location).read("a").count() == 1

    with Store(spark, location) as store:
        store.replace("a", spark.range(3))
    assert (store.read("a").count(), store.read("b").count(), snapshot_df.count()) == (
        3,
        1,
        1,
    )
    unused_folder_tables = [
        Path(folder).parent.name for folder in store.unused_folders()
    ]
    assert unused_folder_tables.count("a") == 2


def test_concurrent_publish_rejects_second_writer(spark, location):
    first_writer = Store(spark, location)
    second_writer = Store(spark, location)
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


def test_missing_table_error_includes_table_name(spark, location):
    with pytest.raises(LookupError, match="holds no table nothing"):
        Store(spark, location).read("nothing")


def test_replace_partition_preserves_other_partition_files(spark, location):
    store = Store(spark, location)
    schema = "value string, year int"
    store.replace("t", table(spark, schema, [("a", 1), ("b", 2), ("c", 12)]), ["year"])
    unchanged_files = {
        path for path in store.read("t").inputFiles() if "year=12" in path
    }
    store.append("t", table(spark, schema, [("d", 2)]))
    store.replace_partition("t", {"year": 2}, table(spark, schema, [("e", 2)]))
    store.replace_partition("t", {"year": 1}, table(spark, schema, []))
    assert rows(store.read("t")) == [("c", 12), ("e", 2)]
    assert unchanged_files < set(store.read("t").inputFiles())
    with pytest.raises(ValueError, match="not partitioned by value"):
        store.replace_partition("t", {"value": "c"}, table(spark, schema, []))


def test_upsert_keeps_latest_revision_before_and_after_compaction(
    spark, location, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_REVISIONS", 3)
    store, expected = Store(spark, location), {}
    keyed_table = KeyedTable(store, "levels", "key")
    for step, keys in enumerate(["abc", "bd", "", "be", "a"]):
        expected.update(dict.fromkeys(keys, step))
        keyed_table.upsert(
            table(spark, "key string, step int", [(key, step) for key in keys])
        )
        assert rows(keyed_table.read()) == sorted(expected.items())
    assert len(store.tables["levels"]["folders"]) == 2


def test_temporary_table_uses_checkpoint_dir_and_is_cleaned_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in scratch_root(spark)
    with temporary_table(spark.range(3)) as temp_df:
        data_file = Path(temp_df.inputFiles()[0].removeprefix("file://"))
        assert data_file.is_relative_to(checkpoint_dir) and data_file.exists()
    assert not data_file.exists()


def test_releasing_scratch_keeps_result_and_deletes_intermediate_tables(spark):
    @releasing_scratch
    def double_ids(df):
        return materialize_to_parquet(
            materialize_to_parquet(df).selectExpr("2 * id AS id")
        )

    root = Path(scratch_root(spark).removeprefix("file:"))
    before = set(root.iterdir())
    assert rows(double_ids(spark.range(2))) == [(0,), (2,)]
    assert len(set(root.iterdir()) - before) == 1


def test_accumulate_compacts_batches_without_losing_rows(spark, location, monkeypatch):
    monkeypatch.setattr(stores, "MAX_WRITES", 4)
    for batch in range(12):
        with Store(spark, location) as store:
            store.accumulate(
                "log", table(spark, "id int, odd int", [(batch, batch % 2)]), ["odd"]
            )
        assert len({path.split("/")[0] for path in store.tables["log"]["folders"]}) <= 4
        assert rows(store.read_last_write("log"))[-1] == (batch, batch % 2)
    assert rows(store.read("log")) == [(batch, batch % 2) for batch in range(12)]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=sc, conf={}))


@pytest.fixture(scope="module")
def stocked(spark, small_dir, tmp_path_factory) -> str:
    """Return the path of a warehouse with date and product dimensions and two inventory rows."""
    location = str(tmp_path_factory.mktemp("stocked"))
    tables.dim_date(spark, small_dir, location)
    tables.fact_inventory(spark, small_dir, location)
    return location


@pytest.mark.parametrize(
    "damage, finding",
    [
        ({"inventory_key": 9}, "'row_count': 2, 'distinct_keys': 1"),
        ({"stock_quantity": None}, "'incomplete_rows': 2"),
        ({"product_key": 99}, "'orphan_rows': 2"),
        ({"date_key": 20100101}, "'orphan_rows': 2"),
    ],
)
def test_fact_table_violating_constraints_is_not_published(
    spark, stocked, damage, finding
):
    warehouse = Warehouse(spark, stocked)
    before = rows(warehouse.read("fact_inventory"))
    overrides = {name: lit(value).cast("int") for name, value in damage.items()}
    with pytest.raises(ConstraintViolation, match=finding), warehouse:
        warehouse.replace(
            "fact_inventory", warehouse.read("fact_inventory").withColumns(overrides)
        )
    assert rows(Warehouse(spark, stocked).read("fact_inventory")) == before


def test_rejects_dimension_reload_without_dependent_facts(spark, small_dir, stocked):
    with pytest.raises(ConstraintViolation, match="reload them together"):
        tables.dim_product(spark, small_dir, stocked)


def test_date_dimension_reload_must_cover_existing_facts(spark, small_dir, stocked):
    with pytest.raises(ConstraintViolation, match="'orphan_rows': 1"):
        tables.dim_date(spark, small_dir, stocked, first_day=date(2002, 1, 10))
    assert (
        tables.dim_date(spark, small_dir, stocked, last_day=date(2002, 1, 31)).count()
        == 31
    )
    assert Warehouse(spark, stocked).calendar.last == date(2002, 1, 31)
