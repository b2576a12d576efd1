"""Sales line pricing. A price is valid from its effective date until the product's next one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, nullif, struct, when

from starwright.functions.measures import line_amount
from starwright.functions.text import normalize_id
from starwright.model.typed import (
    parse_billed_lines,
    parse_price_history,
    parse_sales_lines,
)
from starwright.operators.lookups import Probe
from starwright.operators.periods import (
    AsOfLookup,
    PeriodLookup,
    estimate_date_range,
    with_valid_to,
)
from starwright.sources.tables import Inputs
from starwright.storage.scratch import checkpoint

# Range join bin size: roughly one price period, so each line is compared with one or two periods
# and each period spans few bins.
_PRICE_BIN_DAYS = 128


def build_price_periods(raw_prices: DataFrame) -> DataFrame:
    """Build one period per product and effective date, with its price count, minimum and maximum."""
    daily_prices = (
        parse_price_history(raw_prices)
        .groupBy("product_id", "valid_from")
        .agg(
            count("*").alias("price_rows"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
        )
    )
    return with_valid_to(daily_prices, ["product_id"])


def join_price_period(
    lines: DataFrame, raw_prices: DataFrame, how: str = "left"
) -> DataFrame:
    """Join lines with normalized ids to the effective `build_price_periods` row, without fan-out."""
    periods = checkpoint(build_price_periods(raw_prices))
    lookup = PeriodLookup(
        periods,
        ["product_id"],
        estimate_date_range(periods, "valid_from"),
        _PRICE_BIN_DAYS,
    )
    return lookup.join(lines, "sale_date", how)


class PriceList:
    """As-of price lookup, built once and reused across batches of sales lines."""

    def __init__(self, raw_prices: DataFrame) -> None:
        self._periods = AsOfLookup(
            parse_price_history(raw_prices), ["product_id"], "unit_price"
        )

    def price(
        self, lines: DataFrame, probe: DataFrame | Probe | None = None
    ) -> DataFrame:
        """Add `unit_price` and `line_amount` to the output of `parse_sales_lines`.

        Lines with no effective price are dropped, and time of day is ignored. Multiple prices on
        one date each yield a row, and a null price takes effect like any other. For `probe`, see
        `Lookup.join`.
        """
        priced = self._periods.in_force(lines, "sale_date", probe)
        return priced.withColumn(
            "line_amount", line_amount(col("units"), col("unit_price"))
        )

    def price_as_billed(self, raw_sales: DataFrame) -> DataFrame:
        """Price raw lines, preserving their original, unnormalized ids."""
        billed_lines = parse_billed_lines(raw_sales)
        # Most ids are already normalized. Keep the original only if it differs, to shuffle less.
        normalized_id = normalize_id("product_id")
        product_id_cols = {
            "product_id": normalized_id,
            "_spelling": nullif(col("product_id"), normalized_id),
        }
        priced = self.price(billed_lines.withColumns(product_id_cols))
        original_id = coalesce("_spelling", "product_id")
        return priced.withColumn("product_id", original_id).drop("_spelling")

    def unpriced(self, raw_sales: DataFrame) -> DataFrame:
        """Return the raw lines that pricing drops, with their original values and a `reason`."""
        lines = parse_sales_lines(
            raw_sales.withColumn("written", struct(*raw_sales.columns))
        )
        has_sale_date = col("sale_date").isNotNull()
        reason = when(has_sale_date, "no price in force").otherwise("unreadable day")
        unmatched = self._periods.uncovered(lines, "sale_date")
        return unmatched.select("written.*", reason.alias("reason"))


def priced_sales(inputs: Inputs) -> DataFrame:
    """Return the staged sales lines with normalized ids and their effective prices."""
    return PriceList(inputs["raw_prices"]).price(parse_sales_lines(inputs["raw_sales"]))
