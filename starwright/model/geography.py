"""Places and their sales regions, for the customer and sale geography dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper

from starwright.functions.text import normalize_name, normalize_id
from starwright.model.schema import DIM_CUSTOMER_GEO
from starwright.operators.members import deduplicate_ignoring_case
from starwright.operators.screening import ValidationResult, missing, screen

PLACE_COLUMNS = tuple(DIM_CUSTOMER_GEO.attributes)

# Case-insensitive city and state keys for joining addresses to places.
TOWN_COLUMNS = ("town_city", "town_state")


def filter_has_postal_code(raw_geography: DataFrame) -> DataFrame:
    """Keep rows with a non-null postal code, even if it is blank."""
    return raw_geography.filter(col("postal_code").isNotNull())


def clean_places(raw_geography: DataFrame) -> ValidationResult:
    """Clean and deduplicate places, ignoring case. Reject rows missing a city, state or region."""
    accepted, rejected = screen(
        filter_has_postal_code(raw_geography), missing("city", "state", "region")
    )
    cleaned = accepted.select(*map(DIM_CUSTOMER_GEO.clean, PLACE_COLUMNS))
    return ValidationResult(deduplicate_ignoring_case(cleaned, PLACE_COLUMNS), rejected)


def key_places_by_town(places: DataFrame) -> DataFrame:
    """Add the `TOWN_COLUMNS` join keys to places."""
    return places.withColumns(
        {"town_city": upper("city"), "town_state": upper("state")}
    )


def key_addresses_by_town(addresses: DataFrame) -> DataFrame:
    """Replace each address's city and state with the `TOWN_COLUMNS` join keys."""
    join_keys = {
        "town_city": normalize_name("city"),
        "town_state": normalize_name("state"),
    }
    return addresses.withColumns(join_keys).drop("city", "state")


def to_sale_places(customer_places: DataFrame, sale_places: DataFrame) -> DataFrame:
    """Map customer places to sale places by joining on city, state and postal code.

    Sales have no reliable location of their own, so the customer's location is used instead.
    A postal code that spans two regions yields two rows.
    """
    join_keys = {
        f"_{name}": normalize_id(name) for name in ("city", "state", "postal_code")
    }
    keyed_places = customer_places.withColumns(join_keys).drop(*PLACE_COLUMNS)
    return keyed_places.join(sale_places.withColumns(join_keys), list(join_keys)).drop(
        *join_keys
    )
