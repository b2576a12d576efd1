"""Combine and clean retail and wholesale customers, and resolve their locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, upper

from starwright.functions.dates import read_any_day
from starwright.functions.text import is_not_blank, normalize_name, normalize_id
from starwright.model.geography import (
    PLACE_COLUMNS,
    TOWN_COLUMNS,
    key_addresses_by_town,
    key_places_by_town,
)
from starwright.model.schema import DIM_CUSTOMER
from starwright.operators.lookups import Lookup
from starwright.operators.members import UNKNOWN, UNKNOWN_KEY
from starwright.operators.screening import ValidationResult, missing, screen
from starwright.operators.stacking import union_labelled

RETAIL = "Minorista"
WHOLESALE = "Mayorista"

MASTER_ATTRIBUTES = ("full_name", "birth_date", "customer_type", *PLACE_COLUMNS)


def union_customers(raw_retail: DataFrame, raw_wholesale: DataFrame) -> DataFrame:
    """Union both raw sources, tagged by `customer_type`. Companies have a name but no birth date."""
    companies = raw_wholesale.withColumnRenamed("company_name", "full_name")
    return union_labelled("customer_type", {RETAIL: raw_retail, WHOLESALE: companies})


def clean_customers(
    raw_retail: DataFrame, raw_wholesale: DataFrame
) -> ValidationResult:
    """Parse customers and add town join keys and `own_postal_code`. Id and name are required."""
    raw_customers = union_customers(raw_retail, raw_wholesale)
    accepted, rejected = screen(raw_customers, missing("customer_id", "full_name"))
    customers = key_addresses_by_town(accepted).withColumns(
        {
            "customer_id": DIM_CUSTOMER.clean("customer_id"),
            "full_name": DIM_CUSTOMER.clean("full_name"),
            "birth_date": read_any_day("birth_date"),
            "own_postal_code": normalize_name("postal_code"),
        }
    )
    return ValidationResult(customers.drop("postal_code"), rejected)


def join_customer_places(customers: DataFrame, customer_places: DataFrame) -> DataFrame:
    """Build customer dimension rows without surrogate keys, one per record and place in its town.

    Postal code is not part of the join key, so a town with two codes yields two rows per customer.
    Records with an unmatched town reference the unknown member.
    """
    towns = key_places_by_town(customer_places).select(
        *TOWN_COLUMNS, "customer_geo_key"
    )
    joined = Lookup(towns, *TOWN_COLUMNS, live=True).join(customers, "left")
    return joined.fillna({"customer_geo_key": UNKNOWN_KEY}).select(
        *DIM_CUSTOMER.attributes
    )


def build_master_records(
    customers: DataFrame, places: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to one record and place per customer id and any extra `per` columns.

    Survivorship rules, in priority order: a matched town, a place matching the record's postal
    code, then wholesale over retail. Ties are broken by the smallest values.
    `candidates` is the number of record and place pairs considered.
    """
    towns = key_places_by_town(places)
    min_place = F.min(struct("postal_code", "region", "city", "state"))
    by_town = towns.groupBy(*TOWN_COLUMNS).agg(
        min_place.alias("town_place"), count("*").alias("places")
    )
    postal_code_key = upper("postal_code").alias("own_postal_code")
    by_postal_code = towns.groupBy(*TOWN_COLUMNS, postal_code_key).agg(
        min_place.alias("own_place")
    )

    customers_with_id = customers.filter(is_not_blank("customer_id"))
    joined = Lookup(by_town, *TOWN_COLUMNS).join(customers_with_id, "left")
    joined = Lookup(by_postal_code, *TOWN_COLUMNS, "own_postal_code").join(
        joined, "left", probe=customers_with_id
    )

    priority = struct(
        col("town_place").isNull(),
        col("own_place").isNull(),
        col("customer_type") != WHOLESALE,
        "full_name",
        col("birth_date").isNull(),
        "birth_date",
        coalesce("own_place", "town_place").alias("place"),
        "customer_type",
    )
    master_records = joined.groupBy(
        normalize_id("customer_id").alias("customer_id"), *per
    ).agg(
        F.min(priority).alias("best"),
        F.sum(coalesce("places", lit(1))).alias("candidates"),
    )
    return master_records.select(
        "customer_id",
        *per,
        "best.full_name",
        "best.birth_date",
        "best.customer_type",
        *(
            coalesce(f"best.place.{name}", lit(UNKNOWN)).alias(name)
            for name in PLACE_COLUMNS
        ),
        "candidates",
    )
