"""Numeric parsing. Blank, malformed or overflowing input returns null.

Spark's casts accept more than the staging formats allow (exponents, tabs, 'NaN'), so each parser
validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, trim, try_divide, when

from starwright.functions.text import matches_pattern

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_FLOAT = rf"{_DECIMAL}(?:[eE][+-]?[0-9]+)?"


def read_integer(text: Column | str) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return when(matches_pattern(text, _INTEGER), trim(text).try_cast("int"))


def read_decimal(text: Column | str, decimal_type: str) -> Column:
    """Parse a decimal without an exponent as `decimal_type`, rounding ties away from zero."""
    return when(matches_pattern(text, _DECIMAL), trim(text).try_cast(decimal_type))


def is_numeric(text: Column | str) -> Column:
    """Check whether the text is a decimal number with an optional exponent."""
    return coalesce(matches_pattern(text, _FLOAT), lit(False))


def parse_float(text: Column | str) -> Column:
    """Parse a decimal number with an optional exponent as a double."""
    return when(is_numeric(text), trim(text).try_cast("double"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def sum_or_zero(values: Column | str) -> Column:
    """Sum a column, returning zero instead of null if it has no non-null values."""
    return coalesce(F.sum(values), lit(0))
