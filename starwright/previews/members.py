"""Previews of each step that transforms master data into dimension rows."""

from pyspark.sql import DataFrame, SparkSession

from starwright.model.customers import (
    clean_customers,
    join_customer_places,
    union_customers,
)
from starwright.model.employees import clean_employees, filter_has_employee_id
from starwright.model.geography import (
    PLACE_COLUMNS,
    clean_places,
    filter_has_postal_code,
)
from starwright.model.schema import DIM_CUSTOMER_GEO, DIM_EMPLOYEE
from starwright.operators.keys import with_ordered_key
from starwright.operators.members import build_dimension, deduplicate_ignoring_case
from starwright.operators.stacking import union_all
from starwright.sources.tables import Inputs
from starwright.star.derived import DerivedStar


def employees_with_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the employee rows whose id is neither null nor blank."""
    return filter_has_employee_id(Inputs(spark, source_dir)["raw_employees"])


def cleaned_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return employees with dates parsed and strings trimmed and truncated to column widths."""
    return clean_employees(Inputs(spark, source_dir)["raw_employees"]).accepted


def employees_with_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return employees with the surrogate keys a load would assign, plus the unknown member."""
    return build_dimension(cleaned_employees(spark, source_dir), DIM_EMPLOYEE)


def labelled_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the raw retail and wholesale customers, tagging each row with its customer type."""
    inputs = Inputs(spark, source_dir)
    return union_customers(inputs["raw_retail"], inputs["raw_wholesale"])


def addresses_with_postal_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the addresses that have a postal code from the geography and customer sources."""
    sources = [
        Inputs(spark, source_dir)["raw_geography"],
        labelled_customers(spark, source_dir),
    ]
    return filter_has_postal_code(
        union_all(sources).select("city", "state", "postal_code")
    )


def distinct_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the addresses that have a postal code, ignoring case and surrounding whitespace.

    The result is the set of addresses that a complete geography dimension would contain.
    """
    addresses = addresses_with_postal_codes(spark, source_dir)
    cleaned = addresses.select(*map(DIM_CUSTOMER_GEO.clean, addresses.columns))
    return deduplicate_ignoring_case(cleaned, cleaned.columns)


def customer_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cleaned retail and wholesale customers with the city used for the geography lookup."""
    inputs = Inputs(spark, source_dir)
    return clean_customers(inputs["raw_retail"], inputs["raw_wholesale"]).accepted


def customers_with_geo_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join customers to every geography key for their city (case-insensitive), or -1 if none."""
    places = clean_places(Inputs(spark, source_dir)["raw_geography"]).accepted
    keyed_places = with_ordered_key(places, DIM_CUSTOMER_GEO.key, PLACE_COLUMNS)
    return join_customer_places(customer_records(spark, source_dir), keyed_places)


def customer_sale_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the locations each customer's sales will be attributed to, or null if unmatched."""
    places = DerivedStar(Inputs(spark, source_dir)).customer_places()
    return places.select("customer_id", "customer_type", "birth_date", *PLACE_COLUMNS)
