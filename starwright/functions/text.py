"""Text cleaning and comparison. Trimming removes spaces only; tabs are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, rlike, rtrim, substring, trim, upper


def clean_text(text: Column | str, width: int) -> Column:
    """Trim the text and truncate it to `width` characters."""
    return substring(trim(text), 1, width)


def normalize_id(text: Column | str) -> Column:
    """Normalize an id for comparison by uppercasing it and removing trailing spaces.

    Leading spaces are preserved, so ' P1' does not match the product 'P1'.
    """
    return upper(rtrim(text))


def normalize_name(text: Column | str) -> Column:
    """Normalize a name for comparison by trimming and uppercasing it. Accents are preserved."""
    return upper(trim(text))


def trim_lower(text: Column | str) -> Column:
    """Trim and lowercase the text."""
    return lower(trim(text))


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text has a non-space character. Null returns null, which filters drop."""
    return trim(text) != ""


def initial(text: Column | str) -> Column:
    """Return the first character of the trimmed text, in uppercase."""
    return upper(clean_text(text, 1))


def matches_pattern(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches a regex, ignoring surrounding spaces."""
    return rlike(text, lit(rf"^ *(?:{pattern}) *\z"))


def first_word_matches(text: Column | str, pattern: str) -> Column:
    """Check whether the first space-delimited word of the trimmed text matches a regex."""
    return rlike(text, lit(rf"^ *(?:{pattern})(?: |\z)"))
