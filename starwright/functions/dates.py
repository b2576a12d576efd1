"""Date parsing and calendar arithmetic. Unparseable text returns null.

No time-zone-aware timestamps are used, so results do not depend on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    dayofmonth,
    dayofweek,
    floor,
    lit,
    lpad,
    make_date,
    month,
    regexp_replace,
    substring,
    substring_index,
    trim,
    when,
    year,
)

from starwright.functions.numbers import parse_float
from starwright.functions.text import first_word_matches, matches_pattern

_YEAR = r"(?!0000)[0-9]{4}"
_ISO_DATE = rf"{_YEAR}-[0-9][0-9]?-[0-9][0-9]?"
_US_DATE = rf"([0-9][0-9]?)/([0-9][0-9]?)/({_YEAR})"
_COMPACT_DATE = rf"({_YEAR})([0-9][0-9])([0-9][0-9])"
_DATETIME_12H = r"[^ ]+ (?:0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [aApP]\.[mM]\."

# Spreadsheets store a date as the number of days since this epoch.
SERIAL_EPOCH = date(1899, 12, 30)


def _first_word(text: Column | str) -> Column:
    return substring_index(trim(text), " ", 1)


def _reformat_and_parse_date(
    text: Column | str, pattern: str, iso_replacement: str
) -> Column:
    parsed_date = regexp_replace(_first_word(text), pattern, iso_replacement).try_cast(
        "date"
    )
    return when(first_word_matches(text, pattern), parsed_date)


def read_iso_day(text: Column | str) -> Column:
    """Parse the first word as a valid yyyy-M-d date, ignoring any time after it."""
    return when(first_word_matches(text, _ISO_DATE), _first_word(text).try_cast("date"))


def read_us_day(text: Column | str) -> Column:
    """Parse the first word as a valid M/d/yyyy date, ignoring any time after it."""
    return _reformat_and_parse_date(text, _US_DATE, "$3-$1-$2")


def read_any_day(text: Column | str) -> Column:
    """Parse the first word as a valid yyyy-M-d, M/d/yyyy or yyyyMMdd date."""
    compact_date = _reformat_and_parse_date(text, _COMPACT_DATE, "$1-$2-$3")
    return coalesce(read_iso_day(text), read_us_day(text), compact_date)


def read_serial_day(text: Column | str) -> Column:
    """Parse a spreadsheet serial number as a date, truncating the fractional time of day."""
    days = parse_float(text).try_cast("int")
    in_range = days.between(
        (date.min - SERIAL_EPOCH).days, (date.max - SERIAL_EPOCH).days
    )
    return when(in_range, date_add(lit(SERIAL_EPOCH), days))


def read_us_moment(text: Column | str) -> Column:
    """Convert 'M/d/yyyy hh:mm:ss a.m.' to a sortable 'yyyy-MM-dd HH:mm:ss' string.

    A missing or malformed time defaults to midnight.
    """
    time_12h = substring_index(trim(text), " ", -2)
    pm_offset = when(time_12h.ilike("%p.m."), 12).otherwise(0)
    hour = substring(time_12h, 1, 2).try_cast("int") % 12 + pm_offset
    time_24h = concat(lpad(hour.cast("string"), 2, "0"), substring(time_12h, 3, 6))
    return concat(
        read_us_day(text).cast("string"),
        lit(" "),
        when(matches_pattern(text, _DATETIME_12H), time_24h).otherwise("00:00:00"),
    )


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def date_from_key(key: Column) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    return make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def is_weekend(date_col: Column | str) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return dayofweek(date_col).isin(1, 7)


def age_on(as_of_date: Column | str, birth_date: Column | str) -> Column:
    """Return the age in whole years on `as_of_date`; negative if that precedes `birth_date`."""
    return floor((date_key(as_of_date) - date_key(birth_date)) / 10000).cast("int")
