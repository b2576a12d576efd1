"""The date dimension shared by both fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    month,
    quarter,
    year,
)

from starwright.functions.dates import date_key, is_weekend, read_serial_day
from starwright.model.schema import DIM_DATE
from starwright.operators.periods import DateRange


def date_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return the date attributes, except the holiday flag. Names are in English; Sunday is 1."""
    return {
        "date_key": date_key(date_col),
        "year": year(date_col),
        "quarter": quarter(date_col),
        "month": month(date_col),
        "month_name": date_format(date_col, "MMMM"),
        "day": dayofmonth(date_col),
        "weekday": dayofweek(date_col),
        "weekday_name": date_format(date_col, "EEEE"),
        "is_weekend": is_weekend(date_col),
    }


def with_holiday_flag(
    df: DataFrame, date_col: str, raw_holidays: DataFrame
) -> DataFrame:
    """Add `is_holiday`, which is true if a named holiday falls on the row's date.

    Holidays come from a spreadsheet that uses serial dates. Its header row and dates written as
    text are not numeric and are ignored.
    """
    named_holidays = raw_holidays.filter(col("name").isNotNull())
    holidays = named_holidays.select(
        read_serial_day("serial").alias(date_col), lit(True).alias("is_holiday")
    )
    return df.join(holidays.distinct(), date_col, "left").fillna({"is_holiday": False})


def build_date_dimension(raw_holidays: DataFrame, calendar: DateRange) -> DataFrame:
    """Build the date dimension with one row per day."""
    dates = calendar.days(raw_holidays.sparkSession, "calendar_date")
    enriched = dates.withColumns(date_attributes("calendar_date"))
    return with_holiday_flag(enriched, "calendar_date", raw_holidays).select(
        *DIM_DATE.columns
    )
