"""Star schema views for reports: facts joined to dimension attributes and filtered by slicers.

A star is either read from a loaded warehouse or derived directly from staging tables when no
warehouse load is needed. Both return the same rows.
"""

from pyspark.sql import SparkSession

from starwright.model.schema import FACT_INVENTORY, FACT_SALES
from starwright.model.warehouse import Warehouse
from starwright.sources.tables import Inputs
from starwright.star.base import Star
from starwright.star.derived import DerivedStar
from starwright.star.slicers import NO_SLICERS, Slicers
from starwright.star.stored import StoredStar


def open_star(
    spark: SparkSession, location: str, slicers: Slicers = NO_SLICERS
) -> Star:
    """Return a `StoredStar` if `location` has a fact table, else a `DerivedStar` of its inputs."""
    warehouse = Warehouse(spark, location)
    if FACT_SALES.name in warehouse or FACT_INVENTORY.name in warehouse:
        return StoredStar(warehouse, slicers)
    return DerivedStar(Inputs(spark, location), slicers)
