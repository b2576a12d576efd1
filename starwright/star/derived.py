"""Star schema derived directly from staging tables, without surrogate keys or stored facts."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    month,
    rand,
    struct,
    when,
    year,
)

from starwright.model.calendar import build_date_dimension
from starwright.model.customers import clean_customers
from starwright.model.employees import employee_attributes
from starwright.model.facts import (
    INVOICE_AMOUNTS,
    build_inventory_candidates,
    invoice_out_of_range,
    line_rejection_rules,
    with_measures,
)
from starwright.model.geography import (
    PLACE_COLUMNS,
    TOWN_COLUMNS,
    clean_places,
    key_places_by_town,
    to_sale_places,
)
from starwright.model.invoices import (
    DiscountRules,
    invoice_amounts,
    aggregate_invoice_days,
    load_prices_and_rules,
)
from starwright.model.pricing import PriceList
from starwright.model.products import product_attributes
from starwright.model.schema import CALENDAR, DIM_CUSTOMER, DIM_PRODUCT, DIM_SALE_GEO
from starwright.model.typed import (
    parse_invoiced_lines,
    parse_price_history,
    with_normalized_ids,
)
from starwright.operators.lookups import PROBE_FRACTION, GrowingLookup, Lookup, Probe
from starwright.operators.members import UNKNOWN
from starwright.operators.periods import DateRange
from starwright.operators.screening import screen
from starwright.session import run_concurrently
from starwright.sources.tables import Inputs
from starwright.star.base import ATTRIBUTES, Star, get_needed_attributes
from starwright.star.slicers import NO_SLICERS, Slicers
from starwright.storage.scratch import checkpoint

# Below this gross, no invoice amount can overflow ten digits, even at a rate of +/-999.99%.
_MAX_SAFE_GROSS = 900_000_000
# The N most expensive products use their own price as an upper bound; the rest use the Nth price.
_MAX_EXPENSIVE_PRODUCTS = 10_000

_CUSTOMER_COLUMNS = {*ATTRIBUTES[DIM_CUSTOMER], *ATTRIBUTES[DIM_SALE_GEO], "has_place"}


class DerivedStar(Star):
    """A star that applies the warehouse load rules at query time.

    Sales also expose `billed_region` and `billed_customer_id` from the source line, and
    `has_place`, which indicates whether the customer's town matched (null for unknown customers).
    """

    def __init__(
        self,
        inputs: Inputs,
        slicers: Slicers = NO_SLICERS,
        calendar: DateRange = CALENDAR,
    ) -> None:
        super().__init__(inputs.spark, slicers)
        self._inputs = inputs
        self._calendar = calendar

    def calendar(self) -> DataFrame:
        return build_date_dimension(self._inputs["raw_holidays"], self._calendar)

    def customer_places(self) -> DataFrame:
        """Return one row per customer record and sale place, with a null place if unmatched."""
        customers, _ = clean_customers(
            self._inputs["raw_retail"], self._inputs["raw_wholesale"]
        )
        places, _ = clean_places(self._inputs["raw_geography"])
        town_lookup = Lookup(
            to_sale_places(key_places_by_town(places), places), *TOWN_COLUMNS
        )
        return town_lookup.join(with_normalized_ids(customers), "left")

    def oversized_invoices(self) -> Lookup:
        """Return invoices whose amounts overflow the fact table's columns, flagged `is_oversized`.

        Reports must exclude these invoices even if they select no monetary columns.
        """
        return self._first_pass()[0]

    def _sales(self, required_cols: set[str]) -> DataFrame:
        needs_amounts = not required_cols.isdisjoint(INVOICE_AMOUNTS)
        (prices, (invoices, probe)), products, customers, employees = run_concurrently(
            self.spark,
            partial(self._prices_and_invoices, needs_amounts),
            partial(self._products, required_cols | {"capacity_litres"}),
            partial(self._customers, required_cols),
            partial(self._employees, required_cols),
        )
        probe = probe.transform(self._selected)
        df = self._selected(parse_invoiced_lines(self._inputs["raw_sales"]))

        # Apply the inner joins first to filter out lines early.
        df = products.join(df, probe=probe)
        left_lookups = [employees]
        if self._selects_unlisted_customers():
            left_lookups.append(customers)
        else:
            df = customers.join(df, probe=probe)
        # Fan out duplicates early when no shuffle is needed, so the ID columns can be pruned.
        for lookup in [
            lookup for lookup in left_lookups if _is_broadcast_duplicate_lookup(lookup)
        ]:
            df = _join_members(df, lookup, probe)
            left_lookups.remove(lookup)
        df, _ = screen(
            with_measures(prices.price(df, probe)), line_rejection_rules(self._calendar)
        )
        if needs_amounts or not invoices.is_empty:
            df = invoices.join(df, "inner" if needs_amounts else "anti", probe=probe)
        for lookup in left_lookups:
            df = _join_members(df, lookup, probe)
        return self.slicers.apply(_with_unknown_labels(df))

    def _selected(self, lines: DataFrame) -> DataFrame:
        renamed_df = lines.withColumnRenamed("region", "billed_region")
        new_cols = {
            "billed_customer_id": col("customer_id"),
            **_year_month_columns("sale_date"),
        }
        return self.slicers.apply(renamed_df.withColumns(new_cols))

    def _selects_unlisted_customers(self) -> bool:
        customer_filters = self.slicers.region, self.slicers.customer_type
        return all(UNKNOWN in values for values in customer_filters if values)

    def _prices_and_invoices(
        self, needs_amounts: bool
    ) -> tuple[PriceList, tuple[Lookup, Probe]]:
        if needs_amounts:
            prices, rules = load_prices_and_rules(self._inputs)
            return prices, self._storable_invoices(prices, rules)
        load_prices = partial(PriceList, self._inputs["raw_prices"])
        prices, first_pass_result = run_concurrently(
            self.spark, load_prices, self._first_pass
        )
        return prices, first_pass_result

    def _first_pass(self) -> tuple[Lookup, Probe]:
        """Find the `oversized_invoices` and sample lines for a probe in one scan of the sales.

        A line's amount is bounded by its units times the product's highest daily price. Only the
        few invoices that could overflow based on that bound are re-read and priced exactly.
        """
        top_prices = (
            parse_price_history(self._inputs["raw_prices"])
            .repartition("product_id")
            .groupBy("product_id", "valid_from")
            .agg(F.sum(F.abs(col("unit_price").cast("double"))).alias("price"))
            .groupBy("product_id")
            .agg(F.max("price").alias("price"))
            .orderBy(desc("price"))
            .limit(_MAX_EXPENSIVE_PRODUCTS)
        )
        price = coalesce("price", top_prices.agg(F.min("price")).scalar())
        lines = parse_invoiced_lines(self._inputs["raw_sales"])
        # Every line counts towards its invoice; sampled lines get a second, separately grouped row.
        flags = when(rand(0) < PROBE_FRACTION, lit([False, True])).otherwise(
            lit([False])
        )
        keys = struct("sale_date", "product_id", "customer_id", "employee_id")
        agg_df = checkpoint(
            lines.join(broadcast(top_prices), "product_id", "left")
            .withColumn("is_sample", explode(flags))
            .groupBy("invoice_id", when(col("is_sample"), keys).alias("line"))
            .agg(
                F.sum(F.abs(col("units") * price)).alias("bound"),
                count("*").alias("_copies"),
            )
            .filter(col("line").isNotNull() | (col("bound") >= _MAX_SAFE_GROSS))
        )
        sample_df = agg_df.filter("line IS NOT NULL").select(
            "invoice_id", "line.*", "_copies"
        )

        columns = ["invoice_id", lit(True).alias("is_oversized")]
        oversized = Lookup(
            agg_df.filter("line IS NULL").select(*columns), "invoice_id", live=True
        )
        if not oversized.is_empty:
            candidate_lines = checkpoint(oversized.join(lines, "semi"))
            amounts = _invoice_amounts(
                candidate_lines, *load_prices_and_rules(self._inputs)
            )
            oversized = Lookup(
                amounts.filter(invoice_out_of_range()).select(*columns), "invoice_id"
            )
        return oversized, Probe(partial(_explode_copies, sample_df))

    def _inventory(self, required_cols: set[str]) -> DataFrame:
        products = self._products(required_cols)
        candidates = build_inventory_candidates(
            self._inputs["raw_stock"], products, self._calendar
        )
        df = candidates.filter(col("reason").isNull()).withColumns(
            _year_month_columns("stock_date")
        )
        return self.slicers.apply(df)

    def _storable_invoices(
        self, prices: PriceList, rules: DiscountRules
    ) -> tuple[Lookup, Probe]:
        lines = parse_invoiced_lines(self._inputs["raw_sales"])
        probe = Probe.of(lines)
        amounts = _invoice_amounts(lines, prices, rules, probe)
        return (
            GrowingLookup(amounts.filter(~invoice_out_of_range()), "invoice_id"),
            probe,
        )

    def _products(self, required_cols: set[str]) -> Lookup:
        columns = get_needed_attributes(DIM_PRODUCT, required_cols - {"product_id"})
        products = product_attributes(self._inputs["raw_products"], *columns)
        return Lookup(self.slicers.apply(products), "product_id", live=True)

    def _customers(self, required_cols: set[str]) -> Lookup:
        if required_cols.isdisjoint(_CUSTOMER_COLUMNS):
            return _build_duplicate_lookup(self.customer_places(), "customer_id")
        customers = self.customer_places().select(
            *get_needed_attributes(DIM_CUSTOMER, required_cols | {"customer_id"}),
            *get_needed_attributes(DIM_SALE_GEO, required_cols),
            col("customer_id").alias("listed_customer_id"),
            col("region").isNotNull().alias("has_place"),
        )
        if not self._selects_unlisted_customers():
            customers = self.slicers.apply(_with_unknown_labels(customers))
        return Lookup(customers, "customer_id")

    def _employees(self, required_cols: set[str]) -> Lookup:
        employees = employee_attributes(self._inputs["raw_employees"])
        if "employee_id" not in required_cols:
            return _build_duplicate_lookup(employees, "employee_id")
        lookup_df = employees.withColumn("listed_employee_id", col("employee_id"))
        return Lookup(lookup_df, "employee_id", live=True)


def _invoice_amounts(
    lines: DataFrame,
    prices: PriceList,
    rules: DiscountRules,
    probe: Probe | None = None,
) -> DataFrame:
    return invoice_amounts(
        rules.apply(aggregate_invoice_days(prices.price(lines, probe)))
    )


def _build_duplicate_lookup(dim_df: DataFrame, id_column: str) -> Lookup:
    """Count `_copies` per duplicate ID, since an unselected dimension only affects join fan-out."""
    counts = dim_df.groupBy(id_column).agg(count("*").alias("_copies"))
    return Lookup(counts.filter("_copies > 1"), id_column)


def _is_broadcast_duplicate_lookup(lookup: Lookup) -> bool:
    return lookup.is_broadcast and "_copies" in lookup.table.columns


def _join_members(rows: DataFrame, lookup: Lookup, probe: Probe) -> DataFrame:
    """Left join a dimension, emitting each row once per matching member, or once if unmatched."""
    if "_copies" not in lookup.table.columns:
        return lookup.join(rows, "left", probe=probe)
    return (
        rows
        if lookup.is_empty
        else _explode_copies(lookup.join(rows, "left", probe=probe))
    )


def _explode_copies(rows: DataFrame) -> DataFrame:
    copies = array_repeat(lit(0), coalesce("_copies", lit(1)).cast("int"))
    return rows.withColumn("_copy", explode(copies)).drop("_copy", "_copies")


def _with_unknown_labels(rows: DataFrame) -> DataFrame:
    """Fill unmatched lookup values with 'Unknown', consistent with the stored unknown members."""
    sources = {name: name for name in ("customer_type", *PLACE_COLUMNS)}
    sources |= {
        "customer_id": "listed_customer_id",
        "employee_id": "listed_employee_id",
    }
    present = {
        name: source for name, source in sources.items() if source in rows.columns
    }
    return rows.withColumns(
        {name: coalesce(present[name], lit(UNKNOWN)) for name in present}
    )


def _year_month_columns(date_col: str) -> dict[str, Column]:
    return {"year": year(date_col), "month": month(date_col)}
