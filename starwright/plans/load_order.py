"""Load step dependency order and helpers for running all or a subset of the steps."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import SparkSession

from starwright.model.warehouse import Warehouse
from starwright.plans import steps
from starwright.session import run_concurrently
from starwright.sources.tables import Inputs

# Phases run sequentially. Chains within a phase are independent and run concurrently, while the
# steps within a chain run in order.
_PHASES = (
    (
        {
            "dim_customer_geo": steps.load_customer_geography,
            "dim_sale_geo": steps.load_sale_geography,
            "dim_customer": steps.load_customers,
        },
        {"dim_date": steps.load_dates},
        {"dim_product": steps.load_products, "fact_inventory": steps.load_inventory},
        {"dim_employee": steps.load_employees},
        {
            "priced_lines": steps.load_priced_lines,
            "invoice_totals": steps.load_invoice_totals,
            "best_discounts": steps.load_best_discounts,
        },
    ),
    ({"fact_sales": steps.load_sales},),
)

STEPS = {
    name: step for phase in _PHASES for chain in phase for name, step in chain.items()
}

# The sales fact table and all of its upstream dependencies.
SALES_TABLES = tuple(name for name in STEPS if name != "fact_inventory")
INVENTORY_DIMENSIONS = ("dim_date", "dim_product")


def run_in_dependency_order(
    spark: SparkSession, names: Collection[str], step_fn: Callable[[str], None]
) -> None:
    """Call `step_fn` for each step in `names`, after any of its dependencies also in `names`."""
    if unknown_steps := set(names) - set(STEPS):
        raise ValueError(f"no such load steps: {', '.join(sorted(unknown_steps))}")

    def run_chain(chain: list[str]) -> None:
        for name in chain:
            step_fn(name)

    for phase in _PHASES:
        chains = [[name for name in chain if name in names] for chain in phase]
        run_concurrently(
            spark, *(partial(run_chain, chain) for chain in chains if chain)
        )


def run_step(inputs: Inputs, warehouse: Warehouse, name: str) -> None:
    """Fully reload one table, discarding the companion tables of its previous version."""
    warehouse.forget(name)
    STEPS[name](inputs, warehouse)


def load_tables(inputs: Inputs, warehouse: Warehouse, *names: str) -> Warehouse:
    """Run the given steps and publish their tables atomically."""
    with warehouse:
        run_in_dependency_order(
            warehouse.spark, names, partial(run_step, inputs, warehouse)
        )
    return warehouse


def load_missing_tables(inputs: Inputs, warehouse: Warehouse, *names: str) -> Warehouse:
    """Load any of the given tables that do not exist in the warehouse yet."""
    missing = [name for name in names if name not in warehouse]
    return load_tables(inputs, warehouse, *missing) if missing else warehouse
