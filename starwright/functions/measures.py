"""Exact decimal arithmetic for amounts and volumes. Ties round away from zero (HALF_UP)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

PRICE = "decimal(12,4)"
PERCENT = "decimal(5,2)"
LINE_AMOUNT = "decimal(23,4)"
TOTAL_AMOUNT = "decimal(38,4)"
MONEY = "decimal(12,2)"
TOTAL_MONEY = "decimal(22,2)"
CAPACITY = "decimal(10,3)"
LITRES = "decimal(12,3)"
TOTAL_LITRES = "decimal(22,3)"


def line_amount(units: Column, unit_price: Column) -> Column:
    """Multiply units by the unit price, keeping all four decimal places."""
    return (units * unit_price).cast(LINE_AMOUNT)


def litres(units: Column, capacity: Column) -> Column:
    """Multiply units by litres per unit, returning null on overflow."""
    return (units * capacity).try_cast(LITRES)


def percent_of(amount: Column, percent: Column) -> Column:
    """Compute a percentage of an amount, rounded once to cents.

    `amount * percent` is already in cents. Dividing by 100 first would make Spark reduce a
    high-precision decimal to a scale of six, causing double rounding.
    """
    return F.round(amount * percent, 0) * lit(Decimal("0.01"))


def discount_amount(gross: Column, percent: Column) -> Column:
    """Compute the discount on a gross amount, rounded to cents. A null percent is treated as 0."""
    return percent_of(gross, coalesce(percent, lit(0).cast(PERCENT)))


def net_amount(gross: Column, percent: Column) -> Column:
    """Subtract the unrounded discount from the gross amount and round to cents.

    Discount and net are rounded separately, so their sum can differ from the gross by a cent.
    """
    return percent_of(gross, 100 - coalesce(percent, lit(0).cast(PERCENT)))
