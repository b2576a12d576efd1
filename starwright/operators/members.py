"""Dimension helpers: case-insensitive deduplication and unknown members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, upper

from starwright.operators.keys import with_ordered_key
from starwright.operators.stacking import union_all
from starwright.storage.spec import TableSpec

UNKNOWN_KEY = -1
UNKNOWN = "Unknown"


def deduplicate_ignoring_case(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate `columns` case-insensitively, keeping the variant that sorts first."""
    deduplicated_df = df.groupBy(*map(upper, columns)).agg(
        F.min(struct(*columns)).alias("least")
    )
    return deduplicated_df.select("least.*")


def with_unknown_member(members_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the unknown member, which facts reference when a dimension lookup has no match.

    Its keys are -1, its required string columns are 'Unknown' and all other columns are null.
    """
    defaults = [
        lit(UNKNOWN if field.type == "string" else UNKNOWN_KEY).alias(field.name)
        for field in spec.fields
        if field.required
    ]
    return union_all(
        [
            members_df,
            members_df.sparkSession.range(1, numPartitions=1).select(*defaults),
        ]
    )


def build_dimension(members_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Build a dimension with surrogate keys in attribute order and an unknown member if specified."""
    keyed_df = with_ordered_key(members_df, spec.key, spec.attributes)
    return spec.conform(
        with_unknown_member(keyed_df, spec) if spec.has_unknown_member else keyed_df
    )
