"""Fuzzy string joins by edit distance, without a cross join.

If a string is split into `max_edits + 1` segments, at least one segment is unchanged by the edits
and stays near its original position. Joining on segments therefore finds every match (Li, Deng,
Wang and Feng, "Pass-Join", 2011).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    length,
    levenshtein,
    lit,
    substring,
    when,
)

from starwright.operators.lookups import Lookup


def find_fuzzy_matches(
    df: DataFrame,
    text_col: str,
    reference_df: DataFrame,
    candidate_col: str,
    by: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Match `text_col` to `candidate_col` values in the same `by` group within `max_edits` edits.

    Returns one row per distinct pair, with the `by` columns, both strings and their `edit_count`.
    """
    num_segments = max_edits + 1
    segments_df = (
        reference_df.select(*by, candidate_col, length(candidate_col).alias("_length"))
        .withColumn("_segment", explode(lit(list(range(num_segments)))))
        .withColumn("_piece", _piece(candidate_col, num_segments, lit(0)))
    )
    substrings_df = (
        df.select(*by, text_col, inline(_segment_shifts(max_edits)))
        .withColumn("_length", length(text_col) - col("_growth"))
        .withColumn("_piece", _piece(text_col, num_segments, col("_shift")))
    )
    return (
        Lookup(segments_df, *by, "_length", "_segment", "_piece")
        .join(substrings_df)
        .select(
            *by,
            text_col,
            candidate_col,
            levenshtein(text_col, candidate_col, max_edits).alias("edit_count"),
        )
        .filter("edit_count >= 0")
        .distinct()
    )


def _piece(text_col: str, num_segments: int, shift: Column) -> Column:
    """Extract the substring at `_segment`'s position in a string of `_length`, offset by `shift`."""
    start = expr(f"int(_segment * _length DIV {num_segments})")
    end = expr(f"int((_segment + 1) * _length DIV {num_segments})")
    return when(start + shift >= 0, substring(text_col, start + shift + 1, end - start))


def _segment_shifts(max_edits: int) -> Column:
    """Enumerate the possible shifts of each segment for each difference in string length.

    At least one unchanged segment has no more edits on either side than segments on that side.
    """
    shift_exprs = [
        f"struct({length_diff} AS _growth, {segment} AS _segment, {shift} AS _shift)"
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return array(*map(expr, shift_exprs))
