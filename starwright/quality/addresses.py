"""Suggested corrections for customer addresses with no match in the geography table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lower, struct

from starwright.functions.text import trim_lower
from starwright.model.customers import union_customers
from starwright.model.geography import clean_places
from starwright.operators.similarity import find_fuzzy_matches
from starwright.sources.tables import Inputs
from starwright.storage.scratch import checkpoint


def suggest_city_matches(
    spark: SparkSession, source_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest known city in the same state for each unmatched city and state.

    Candidates are ranked by edit distance, with ties broken alphabetically. Those with a distance
    above `max_edits` are excluded. All names are lowercased.
    """
    inputs = Inputs(spark, source_dir)
    join_keys = ["city", "state"]
    places = clean_places(inputs["raw_geography"]).accepted
    known_cities = checkpoint(
        places.select(*(lower(name).alias(name) for name in join_keys)).distinct()
    )
    customers = union_customers(inputs["raw_retail"], inputs["raw_wholesale"])
    addresses = customers.groupBy(
        *(trim_lower(name).alias(name) for name in join_keys)
    ).agg(count("*").alias("customer_rows"))
    unmatched = checkpoint(
        addresses.filter("city != '' AND state != ''").join(
            known_cities, join_keys, "anti"
        )
    )

    candidates = known_cities.withColumnRenamed("city", "suggested_city")
    matches = find_fuzzy_matches(
        unmatched, "city", candidates, "suggested_city", ["state"], max_edits
    )
    best_matches = matches.groupBy(*join_keys).agg(
        F.min(struct("edit_count", "suggested_city")).alias("nearest")
    )
    return unmatched.join(best_matches, join_keys, "left").select(
        *unmatched.columns, "nearest.suggested_city", "nearest.edit_count"
    )
