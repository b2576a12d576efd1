"""Rule-based text classification. The first matching rule takes precedence."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, ilike, lit, when

Rules = Mapping[Any, Sequence[str]]
"""Mapping from each label to its LIKE patterns, in order of precedence."""


def like_any(text: Column | str, patterns: Sequence[str]) -> Column:
    """Check whether the text matches any LIKE pattern, ignoring case. Null text returns false."""
    matches = [ilike(text, lit(pattern)) for pattern in patterns]
    return coalesce(reduce(or_, matches, lit(False)), lit(False))


def case_when(cases: Mapping[Any, Column], default: Any = None) -> Column:
    """Build a CASE WHEN that returns the first value whose condition is true, or `default`."""
    (value, condition), *remaining_cases = cases.items()
    expr = when(condition, value)
    for value, condition in remaining_cases:
        expr = expr.when(condition, value)
    return expr.otherwise(default)


def classify(text: Column | str, rules: Rules, default: Any) -> Column:
    """Return the label of the first rule that matches the text, or `default`."""
    cases = {label: like_any(text, patterns) for label, patterns in rules.items()}
    return case_when(cases, default)
