"""Row-level validation that splits data into accepted and rejected rows."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starwright.functions.rules import case_when


class ValidationResult(NamedTuple):
    """Rows that passed validation, and rejected rows with a `reason` column."""

    accepted: DataFrame
    rejected: DataFrame


def screen(df: DataFrame, rejection_rules: Mapping[str, Column]) -> ValidationResult:
    """Split rows into accepted and rejected, using the first matching rule as the `reason`."""
    reason = case_when(rejection_rules)
    rejected_df = df.withColumn("reason", reason).filter(col("reason").isNotNull())
    return ValidationResult(df.filter(reason.isNull()), rejected_df)


def missing(*columns: str) -> dict[str, Column]:
    """Build a rule for each required column that rejects null values."""
    return {f"missing {column}": col(column).isNull() for column in columns}
