"""The eleven warehouse load steps, one per target table.

Each step reads the staging tables and the output of upstream steps. Rejected rows are written to
companion tables, such as `dim_product.rejected`, with a rejection reason.
"""

from functools import partial

from pyspark.sql import DataFrame

from starwright.model.calendar import build_date_dimension
from starwright.model.customers import clean_customers, join_customer_places
from starwright.model.employees import clean_employees
from starwright.model.facts import (
    SalesDimensions,
    build_valid_sales,
    build_inventory_candidates,
    build_sales_candidates,
)
from starwright.model.geography import clean_places
from starwright.model.invoices import (
    DiscountRules,
    aggregate_dated_totals,
    invoice_amounts,
    to_invoice_totals,
)
from starwright.model.pricing import PriceList
from starwright.model.products import clean_products
from starwright.model.schema import (
    DIM_CUSTOMER,
    DIM_CUSTOMER_GEO,
    DIM_DATE,
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    DIM_SALE_GEO,
    FACT_INVENTORY,
    FACT_SALES,
)
from starwright.model.typed import malformed_rows
from starwright.model.warehouse import Warehouse
from starwright.operators.lookups import (
    GrowingLookup,
    LargeLookup,
    Lookup,
    get_broadcast_limit,
)
from starwright.operators.members import build_dimension
from starwright.operators.screening import ValidationResult
from starwright.plans.fact_layout import (
    INVENTORY_PARTITIONS,
    SALES_PARTITIONS,
    prepare_inventory_for_storage,
    prepare_sales_for_storage,
    numbered,
)
from starwright.session import run_concurrently
from starwright.sources.tables import Inputs
from starwright.storage.spec import TableSpec


def _store_dimension(
    warehouse: Warehouse, spec: TableSpec, members: ValidationResult
) -> None:
    def write_accepted() -> None:
        warehouse.replace(spec.name, build_dimension(members.accepted, spec))

    write_rejected = partial(
        warehouse.replace, f"{spec.name}.rejected", members.rejected
    )
    run_concurrently(warehouse.spark, write_accepted, write_rejected)


def load_customer_geography(inputs: Inputs, warehouse: Warehouse) -> None:
    """Load the distinct locations into the customer geography dimension."""
    _store_dimension(warehouse, DIM_CUSTOMER_GEO, clean_places(inputs["raw_geography"]))


def load_sale_geography(inputs: Inputs, warehouse: Warehouse) -> None:
    """Copy customer geography to the sale geography dimension to avoid rereading the source."""
    places = warehouse.read(DIM_CUSTOMER_GEO.name)
    warehouse.replace(DIM_SALE_GEO.name, places.toDF(*DIM_SALE_GEO.columns))


def load_dates(inputs: Inputs, warehouse: Warehouse) -> None:
    """Load the date dimension for the warehouse's calendar range."""
    dates = build_date_dimension(inputs["raw_holidays"], warehouse.calendar)
    warehouse.replace(DIM_DATE.name, DIM_DATE.conform(dates))


def load_products(inputs: Inputs, warehouse: Warehouse) -> None:
    """Load the cleaned and classified products into the product dimension."""
    products = clean_products(inputs["raw_products"], warehouse.product_rules)
    _store_dimension(warehouse, DIM_PRODUCT, products)


def load_employees(inputs: Inputs, warehouse: Warehouse) -> None:
    """Load the employee dimension."""
    _store_dimension(warehouse, DIM_EMPLOYEE, clean_employees(inputs["raw_employees"]))


def load_customers(inputs: Inputs, warehouse: Warehouse) -> None:
    """Load retail and wholesale customers, joined to the customer geography dimension."""
    accepted, rejected = clean_customers(inputs["raw_retail"], inputs["raw_wholesale"])
    customers_with_geo = join_customer_places(
        accepted, warehouse.members(DIM_CUSTOMER_GEO)
    )
    _store_dimension(
        warehouse, DIM_CUSTOMER, ValidationResult(customers_with_geo, rejected)
    )


def load_priced_lines(inputs: Inputs, warehouse: Warehouse) -> None:
    """Load the priced lines and write malformed sales and price rows to companion tables."""

    def write_lines() -> None:
        prices = PriceList(inputs["raw_prices"])
        warehouse.replace("priced_lines", prices.price_as_billed(inputs["raw_sales"]))

    malformed = {
        "priced_lines.malformed_sales": malformed_rows(
            inputs["raw_sales"], "raw_sales"
        ),
        "priced_lines.malformed_prices": malformed_rows(
            inputs["raw_prices"], "raw_prices"
        ),
    }
    run_concurrently(
        warehouse.spark, write_lines, partial(warehouse.replace_all, malformed)
    )


def load_invoice_totals(inputs: Inputs, warehouse: Warehouse) -> None:
    """Load invoice totals, plus a table repeating them per sale date for discount matching."""
    warehouse.replace(
        "invoice_totals.dated", aggregate_dated_totals(warehouse.read("priced_lines"))
    )
    warehouse.replace(
        "invoice_totals", to_invoice_totals(warehouse.read("invoice_totals.dated"))
    )


def load_best_discounts(inputs: Inputs, warehouse: Warehouse) -> None:
    """Load the best discount per invoice and write malformed rules to a companion table."""
    raw_discounts = inputs["raw_discounts"]
    if "invoice_totals.dated" not in warehouse:
        load_invoice_totals(inputs, warehouse)
    dated_totals = warehouse.read("invoice_totals.dated").dropna(subset=["invoice_id"])
    warehouse.replace_all(
        {
            "best_discounts": DiscountRules(raw_discounts).best(dated_totals),
            "best_discounts.malformed_rules": malformed_rows(
                raw_discounts, "raw_discounts"
            ),
        }
    )


def load_inventory(inputs: Inputs, warehouse: Warehouse) -> None:
    """Load the inventory fact table with stock counts for products in the product dimension."""
    candidates = build_inventory_candidates(
        inputs["raw_stock"], warehouse.product_lookup(), warehouse.calendar
    )
    with numbered(candidates, FACT_INVENTORY) as (accepted, rejected):
        fact = prepare_inventory_for_storage(accepted)
        run_concurrently(
            warehouse.spark,
            partial(warehouse.replace, "fact_inventory", fact, INVENTORY_PARTITIONS),
            partial(warehouse.replace, "fact_inventory.rejected", rejected),
        )


def assemble_sales(warehouse: Warehouse) -> DataFrame:
    """Build candidate sales fact rows from the stored auxiliary tables and dimensions."""
    lookups = _build_sales_lookups(warehouse, live=False)
    return build_sales_candidates(
        warehouse.read("priced_lines"), *lookups, warehouse.calendar
    )


def build_sales_view(warehouse: Warehouse) -> DataFrame:
    """Return the valid rows of `assemble_sales` without materializing any table."""
    lookups = _build_sales_lookups(warehouse, live=True)
    return build_valid_sales(
        warehouse.read("priced_lines"), *lookups, warehouse.calendar
    )


def _build_sales_lookups(
    warehouse: Warehouse, live: bool
) -> tuple[Lookup, SalesDimensions]:
    totals = warehouse.read("invoice_totals")
    discounts = warehouse.read("best_discounts")
    amounts = invoice_amounts(totals.join(discounts, "invoice_id", "left"))

    def build_invoice_lookup() -> Lookup:
        if warehouse.stored_bytes("invoice_totals") > get_broadcast_limit(
            warehouse.spark
        ):
            return LargeLookup(amounts, "invoice_id")
        return GrowingLookup(amounts, "invoice_id", live=live)

    invoice_lookup, dimensions = run_concurrently(
        warehouse.spark, build_invoice_lookup, partial(warehouse.sales_dimensions, live)
    )
    return invoice_lookup, dimensions


def load_sales(inputs: Inputs, warehouse: Warehouse) -> None:
    """Load the sales fact table."""
    with numbered(assemble_sales(warehouse), FACT_SALES) as (accepted, rejected):
        fact = prepare_sales_for_storage(accepted)
        run_concurrently(
            warehouse.spark,
            partial(warehouse.replace, "fact_sales", fact, SALES_PARTITIONS),
            partial(
                warehouse.replace, "fact_sales.rejected", rejected, ["partition_year"]
            ),
        )
