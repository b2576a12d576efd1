"""Range joins between dates and validity periods, used for as-of and band joins.

A pure non-equi join compares every row with every period. To avoid that, dates are grouped into
fixed-width bins. Each period is exploded into the bins it overlaps and each row joins only on its
own bin. This produces an equi-join and also spreads hot keys across bins.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from starwright.operators.lookups import Lookup, PartialBroadcastLookup, Probe
from starwright.operators.ranking import with_running_sum
from starwright.storage.scratch import checkpoint

_NULL_DAY_SENTINEL = -(2**31)

# History entries packed into one row. Must be a power of two for the binary search.
_ENTRIES_PER_CHUNK = 32
# Chunks per bin for a key that has one entry every day.
_CHUNKS_PER_BIN = 128


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end {self.last}"
            )

    def contains(self, date_col: Column) -> Column:
        """Return whether `date_col` falls within the range."""
        return date_col.between(self.first, self.last)

    def days(self, spark: SparkSession, output_col: str) -> DataFrame:
        """Return one row per day, in a date column named `output_col`."""
        offsets_df = spark.range((self.last - self.first).days + 1, numPartitions=1)
        return offsets_df.select(
            date_add(lit(self.first), col("id").cast("int")).alias(output_col)
        )


def estimate_date_range(df: DataFrame, date_col: str) -> DateRange:
    """Estimate a range covering nearly all dates, for use as a `PeriodLookup`'s expected range.

    It extends beyond the 5th and 95th percentiles by at most half their span, so outliers such as
    mistyped years do not widen it. Returns an arbitrary range if there are no dates.
    """
    percentiles = df.agg(
        percentile_approx(date_col, [0.001, 0.05, 0.95, 0.999], 2000)
    ).first()[0]
    lower_tail, p05, p95, upper_tail = (
        day.toordinal() for day in percentiles or [date(2000, 1, 1)] * 4
    )
    margin = (p95 - p05) // 2
    return DateRange(
        *map(
            date.fromordinal,
            (max(lower_tail, p05 - margin), min(upper_tail, p95 + margin)),
        )
    )


class PeriodLookup:
    """A lookup for range joins against periods from `valid_from` to `valid_to`, inclusive.

    `expected_range` should cover most dates. Dates outside it are clamped to the first or last bin,
    so they still match correctly, while open-ended periods explode into a bounded number of rows.
    Periods with reversed or null bounds never match.
    """

    _lookup_type = Lookup

    def __init__(
        self,
        periods_df: DataFrame,
        on: Sequence[str],
        expected_range: DateRange,
        bin_days: int,
    ) -> None:
        self._horizon = expected_range
        self._cell_days = bin_days
        bins = sequence(self._cell("valid_from"), self._cell("valid_to"))
        binned_df = periods_df.filter("valid_from <= valid_to").withColumn(
            "_cell", explode(bins)
        )
        self._lookup = self._lookup_type(binned_df, *on, "_cell")

    def join(
        self,
        df: DataFrame,
        date_col: str,
        how: str = "inner",
        condition: Column | None = None,
        probe: DataFrame | Probe | None = None,
    ) -> DataFrame:
        """Join each row to the periods for its key that contain `date_col`; see `Lookup.join`."""
        # Keep the bin and epoch day non-nullable. Otherwise Spark adds null checks to the scan,
        # which evaluate the date expression again, and dates are often parsed from strings.
        bin_cols = {"_cell": self._cell(date_col)}
        epoch_day = coalesce(unix_date(date_col), lit(_NULL_DAY_SENTINEL))
        in_period = epoch_day.between(unix_date("valid_from"), unix_date("valid_to"))
        joined_df = self._lookup.join(
            df.withColumns(bin_cols),
            how,
            in_period if condition is None else in_period & condition,
            (
                None
                if probe is None
                else probe.transform(lambda keys_df: keys_df.withColumns(bin_cols))
            ),
        )
        return joined_df.drop(*bin_cols)

    def _cell(self, date_col: str) -> Column:
        first = lit(self._horizon.first)
        last = lit(self._horizon.last)
        offset = datediff(least(greatest(date_col, first), last), first)
        return coalesce((offset / self._cell_days).cast("int"), lit(0))


class AsOfLookup(PeriodLookup):
    """A lookup for backward as-of joins against each key's `value` history, dated by `valid_from`.

    Consecutive entries are packed into arrays. This is much more compact than one row per entry and
    bin, so a far longer history can be broadcast before the other side has to be shuffled. Above
    the limit, the most frequent keys still avoid the shuffle; see `PartialBroadcastLookup`.
    """

    _lookup_type = PartialBroadcastLookup

    def __init__(self, history_df: DataFrame, on: Sequence[str], value: str) -> None:
        self._on, self._value = on, value
        # Collapse duplicate entries into a count; they are expanded again after the join.
        duplicate_count = count("*").cast("int").alias("_copies")
        entries_df = checkpoint(
            history_df.groupBy(*on, "valid_from", value).agg(duplicate_count)
        )
        chunks_df = _chunk_history(build_validity_periods(entries_df, on), on, value)
        super().__init__(
            chunks_df,
            on,
            estimate_date_range(entries_df, "valid_from"),
            _ENTRIES_PER_CHUNK * _CHUNKS_PER_BIN,
        )

    def in_force(
        self, df: DataFrame, date_col: str, probe: DataFrame | Probe | None = None
    ) -> DataFrame:
        """Join each row to its key's latest value on or before `date_col`, keeping all ties."""
        matched_df = self.join(df, date_col, probe=probe).withColumn("_last", lit(0))
        last_index = col("_last")
        step = _ENTRIES_PER_CHUNK
        while step := step // 2:
            has_started = get("_days", last_index + step) <= col(date_col)
            matched_df = matched_df.withColumn(
                "_last", when(has_started, last_index + step).otherwise(last_index)
            )
        first_index = array_position("_days", get("_days", last_index)).cast("int") - 1
        entries_df = matched_df.withColumn(
            "_entry", explode(sequence(first_index, last_index))
        )
        copies = array_repeat(lit(0), coalesce(get("_copies", "_entry"), lit(1)))
        exploded_df = entries_df.withColumn("_copy", explode(copies))
        return exploded_df.select(
            *df.columns, get("_values", "_entry").alias(self._value)
        )

    def uncovered(self, df: DataFrame, date_col: str) -> DataFrame:
        """Return the rows `in_force` drops. Histories have no gaps, so only the start is checked."""
        return self._starts.join(df, "anti", col(date_col) >= col("_start"))

    @cached_property
    def _starts(self) -> Lookup:
        start_dates_df = self._lookup.table.groupBy(*self._on).agg(
            F.min("valid_from").alias("_start")
        )
        return Lookup(start_dates_df, *self._on)


def _chunk_history(periods_df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Pack entries into one period per chunk, with `_days`, `_values` and, for duplicates, `_copies`.

    If entries for the same date span several chunks, each chunk covers that date's period.
    """
    chunk_id = floor(
        (row_number().over(_latest_first_window(by)) - 1) / _ENTRIES_PER_CHUNK
    )
    chunks_df = (
        periods_df.withColumn("_run", chunk_id)
        .groupBy(*by, "_run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            sort_array(collect_list(struct("valid_from", value, "_copies"))).alias(
                "_entries"
            ),
        )
    )
    entries = col("_entries")
    return chunks_df.select(
        *by,
        "valid_from",
        "valid_to",
        entries["valid_from"].alias("_days"),
        entries[value].alias("_values"),
        when(array_max(entries["_copies"]) > 1, entries["_copies"]).alias("_copies"),
    )


def _latest_first_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy(unix_date("valid_from").desc())


def with_valid_to(changes_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `valid_to`: the day before the key's next `valid_from`, or `date.max` if there is none.

    `changes_df` has one row per key and date, so the number of dates bounds each window partition.
    """
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*by).orderBy("valid_from")
    )
    return changes_df.withColumn(
        "valid_to", coalesce(date_sub(next_valid_from, 1), lit(date.max))
    )


def build_validity_periods(history_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `valid_to` to each history entry, ending its period before the key's next `valid_from`.

    A `PeriodLookup` over the result is a backward as-of join. Entries with the same date share a
    period, so all of them match. Entries with a null key or date are dropped.
    """
    later_dates_window = _latest_first_window(by).rangeBetween(
        Window.unboundedPreceding, -1
    )
    valid_to = coalesce(
        date_sub(F.min("valid_from").over(later_dates_window), 1), lit(date.max)
    )
    return history_df.dropna(subset=[*by, "valid_from"]).withColumn(
        "valid_to", valid_to
    )


def with_overlap_count(periods_df: DataFrame, output_col: str) -> DataFrame:
    """Add the number of other periods that overlap each period, without a pairwise self-join.

    Counts the periods that start on or before its end, minus those that end before its start.
    Input rows must be distinct.
    """
    endpoints = expr("stack(2, valid_from, 1, valid_to, 0) AS (_day, _starts)")
    events_df = with_running_sum(
        periods_df.select("*", endpoints), "_starts", ["_day", desc("_starts")]
    )
    started_by_end = expr("max(IF(_starts = 0, running_sum, NULL))")
    ended_before_start = expr("max(IF(_starts = 1, position - running_sum, NULL))")
    overlap_count = started_by_end - ended_before_start - 1
    return events_df.groupBy(*periods_df.columns).agg(overlap_count.alias(output_col))


def fill_missing_days(
    daily_df: DataFrame, date_col: str, by: Sequence[str]
) -> DataFrame:
    """Fill each group's missing dates across the table's full date range, with null values.

    `daily_df` has at most one row per group and date. It is read several times, so checkpoint it.
    """
    all_dates = daily_df.agg(sequence(F.min(date_col), F.max(date_col))).scalar()
    date_spine_df = (
        daily_df.select(*by)
        .distinct()
        .withColumn(date_col, all_dates)
        .withColumn(date_col, explode(date_col))
    )
    return date_spine_df.join(daily_df, [*by, date_col], "left")
