"""Upsert customer updates into the master table and rekey sales for late-arriving customers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from starwright.functions.dates import date_from_key
from starwright.functions.rules import case_when
from starwright.model.customers import (
    MASTER_ATTRIBUTES,
    clean_customers,
    build_master_records,
)
from starwright.model.geography import PLACE_COLUMNS, clean_places
from starwright.model.schema import (
    DIM_CUSTOMER,
    DIM_CUSTOMER_GEO,
    DIM_SALE_GEO,
    FACT_SALES,
)
from starwright.model.typed import with_normalized_ids
from starwright.model.warehouse import Warehouse
from starwright.operators.keys import get_max_key, with_ordered_key
from starwright.operators.lookups import Lookup
from starwright.operators.members import UNKNOWN_KEY
from starwright.plans.fact_layout import prepare_sales_for_storage
from starwright.plans.load_order import SALES_TABLES, load_missing_tables
from starwright.session import run_concurrently
from starwright.sources import feeds
from starwright.sources.tables import RAW_COLUMNS, Inputs
from starwright.storage.keyed import KeyedTable
from starwright.storage.scratch import checkpoint
from starwright.storage.store import Store

# Identifies a customer record's source file. Later deliveries compare as greater.
_DELIVERY_TYPE = "struct<delivered_at:timestamp_ntz,file_name:string>"


def build_staged_customers(inputs: Inputs) -> DataFrame:
    """Build one master record per customer from the staging tables."""
    customers_df, _ = clean_customers(inputs["raw_retail"], inputs["raw_wholesale"])
    return build_master_records(
        customers_df, clean_places(inputs["raw_geography"]).accepted
    )


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one record and location per customer ID, so that joins do not fan out sales."""
    return build_staged_customers(Inputs(spark, source_dir))


def delivered_customers(inputs: Inputs) -> DataFrame:
    """Return one master record per customer in the inbound XML, from their latest `delivery`."""
    files_df = inputs["inbound_files"]
    retail_df, wholesale_df = (
        feed.decode(files_df).select("file_name", *RAW_COLUMNS[feed.table])
        for feed in (feeds.RETAIL, feeds.WHOLESALE)
    )
    customers_df = checkpoint(clean_customers(retail_df, wholesale_df).accepted)
    deliveries_df = files_df.select(
        "file_name", struct("delivered_at", "file_name").alias("delivery")
    )
    versioned_df = Lookup(deliveries_df, "file_name", live=True).join(customers_df)
    return (
        build_master_records(
            versioned_df,
            clean_places(inputs["raw_geography"]).accepted,
            per=["delivery"],
        )
        .groupBy("customer_id")
        .agg(F.max(struct("delivery", *MASTER_ATTRIBUTES)).alias("latest"))
        .select("customer_id", "latest.*")
    )


class CustomerMaster:
    """The customer master table: SCD Type 1 attributes, stable surrogate keys and no deletes."""

    NAME = "customer_master"

    def __init__(self, store: Store) -> None:
        self._store = store
        self._table = KeyedTable(store, self.NAME, "customer_id")

    def read(self) -> DataFrame:
        """Return all customers with their surrogate keys."""
        return self._table.read().select(
            "customer_id", "customer_key", *MASTER_ATTRIBUTES
        )

    def catch_up(self, inputs: Inputs) -> DataFrame:
        """Merge the inbound files, initializing the table from staging if it does not exist."""

        def initialize_if_missing() -> None:
            if self.NAME not in self._store:
                self.start(build_staged_customers(inputs))

        updates_df, _ = run_concurrently(
            inputs.spark, partial(delivered_customers, inputs), initialize_if_missing
        )
        return self.merge(updates_df)

    def start(self, customers_df: DataFrame) -> None:
        """Overwrite the master table with these customers, assigning surrogate keys from 1."""
        records_df = customers_df.select("customer_id", *MASTER_ATTRIBUTES)
        keyed_df = with_ordered_key(records_df, "customer_key", ["customer_id"])
        with self._store:
            self._table.replace(
                keyed_df.withColumn("delivery", lit(None).cast(_DELIVERY_TYPE))
            )

    def merge(self, updates_df: DataFrame) -> DataFrame:
        """Upsert new or more recent `delivered_customers` records and return each one's `action`."""
        target_df = self._table.read()
        updates_lookup = Lookup(updates_df, "customer_id")
        existing_df = updates_lookup.join(target_df, "semi").select(
            "customer_id",
            "customer_key",
            col("delivery").alias("held_delivery"),
            struct(*MASTER_ATTRIBUTES).alias("held"),
        )
        action_conditions = {
            "inserted": col("customer_key").isNull(),
            "unchanged": struct(*MASTER_ATTRIBUTES).eqNullSafe(col("held")),
        }
        changes_df = checkpoint(
            updates_lookup.table.join(existing_df, "customer_id", "left")
            .filter("held_delivery IS NULL OR held_delivery < delivery")
            .select(
                *target_df.columns,
                case_when(action_conditions, "updated").alias("action")
            )
        )
        inserts_df = _assign_surrogate_keys(
            changes_df.filter("action = 'inserted'"), target_df
        )
        with self._store:
            self._table.upsert(
                changes_df.filter("action != 'inserted'").unionByName(inserts_df)
            )
        return changes_df.select("customer_id", "action")


def merge_customer_updates(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the inbound customer files into the master table, preserving surrogate keys.

    If the table does not exist, it is initialized from the staged customers. Returns the full table
    with an `action` per customer: 'inserted', 'updated' or 'unchanged'.
    """
    master = CustomerMaster(Warehouse(spark, warehouse_dir))
    actions_df = master.catch_up(Inputs(spark, source_dir))
    merged_df = (
        master.read()
        .join(actions_df, "customer_id", "left")
        .fillna({"action": "unchanged"})
    )
    return merged_df.select("customer_id", "customer_key", "action", *MASTER_ATTRIBUTES)


def find_late_arriving_customers(warehouse: Warehouse, master_df: DataFrame) -> Lookup:
    """Find master records missing from the dimension; add new surrogate keys and geography keys."""
    dim_customer_df = with_normalized_ids(warehouse.members(DIM_CUSTOMER))
    missing_df = master_df.join(
        dim_customer_df.select("customer_id").distinct(), "customer_id", "anti"
    )
    customer_geo_df = warehouse.members(DIM_CUSTOMER_GEO)
    sale_geo_df = warehouse.members(DIM_SALE_GEO)
    geo_lookup = Lookup(
        customer_geo_df.join(sale_geo_df, list(PLACE_COLUMNS)), *PLACE_COLUMNS
    )
    enriched_df = geo_lookup.join(
        _assign_surrogate_keys(missing_df, dim_customer_df), "left"
    )
    return Lookup(
        enriched_df.fillna(UNKNOWN_KEY, ["customer_geo_key", "sale_geo_key"]),
        "customer_id",
    )


def load_late_arriving_customers(
    warehouse: Warehouse, late_customers: Lookup
) -> DataFrame:
    """Append the result of `find_late_arriving_customers` to the dimension and rekey their sales.

    Only the 'unlisted' sales partitions are rewritten, and only their customer and geography keys
    change. Returns the rekeyed fact rows with their customer attributes.
    """
    foreign_keys = ["customer_key", "sale_geo_key"]
    partition_spec = {"partition_customer": "unlisted"}
    unlisted_sales_df = (
        warehouse.read(FACT_SALES.name)
        .filter("partition_customer = 'unlisted'")
        .withColumnRenamed("unlisted_customer_id", "customer_id")
    )
    joined_df = late_customers.join(
        unlisted_sales_df.drop(*foreign_keys), "left"
    ).fillna(UNKNOWN_KEY, foreign_keys)
    is_rekeyed = col("customer_key") != UNKNOWN_KEY
    updated_df = joined_df.withColumn(
        "unlisted_customer_id", when(~is_rekeyed, col("customer_id"))
    )
    if not late_customers.is_empty:
        with warehouse:
            warehouse.append(DIM_CUSTOMER.name, late_customers.table)
            warehouse.replace_partition(
                FACT_SALES.name, partition_spec, prepare_sales_for_storage(updated_df)
            )
    return joined_df.filter(is_rekeyed)


def rekey_late_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reassign stored sales from the unknown member to late-arriving customers.

    Loads the fact table first if it is missing. Returns a summary of rekeyed sales per customer.
    """
    inputs = Inputs(spark, source_dir)
    warehouse = load_missing_tables(
        inputs, Warehouse(spark, warehouse_dir), *SALES_TABLES
    )
    master = CustomerMaster(warehouse)
    master.catch_up(inputs)
    rekeyed_df = load_late_arriving_customers(
        warehouse, find_late_arriving_customers(warehouse, master.read())
    )
    return rekeyed_df.groupBy("customer_id", "customer_type", "region").agg(
        count("*").alias("moved_rows"),
        F.sum("litres").alias("litres"),
        date_from_key(F.min("date_key")).alias("first_date"),
        date_from_key(F.max("date_key")).alias("last_date"),
    )


def _assign_surrogate_keys(
    customers_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Assign surrogate keys in customer ID order, starting after the maximum in `existing_df`."""
    max_key = get_max_key(existing_df, "customer_key")
    return with_ordered_key(
        customers_df.drop("customer_key"), "customer_key", ["customer_id"], max_key
    )
