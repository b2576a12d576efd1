"""The star schema query interface used by reports."""

from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from starwright.model.geography import PLACE_COLUMNS
from starwright.model.schema import (
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    DIM_SALE_GEO,
)
from starwright.star.slicers import Slicers
from starwright.storage.spec import TableSpec

# Attributes available to reports, keyed by dimension.
ATTRIBUTES = {
    DIM_PRODUCT: tuple(DIM_PRODUCT.attributes),
    DIM_CUSTOMER: ("customer_id", "customer_type", "birth_date"),
    DIM_EMPLOYEE: ("employee_id",),
    DIM_SALE_GEO: PLACE_COLUMNS,
}


def get_needed_attributes(
    dimension: TableSpec, required_cols: Collection[str]
) -> list[str]:
    """Return the required columns that belong to `dimension`."""
    return [name for name in ATTRIBUTES[dimension] if name in required_cols]


class Star(ABC):
    """Sales and inventory facts filtered by the same slicers. IDs are normalized or 'Unknown'."""

    def __init__(self, spark: SparkSession, slicers: Slicers) -> None:
        self.spark = spark
        self.slicers = slicers

    def sales(self, *columns: str) -> DataFrame:
        """Return `columns` at the sales fact grain, including only the dimensions they require.

        Available columns: `ATTRIBUTES`, `sale_date`, `year`, `month`, `invoice_id` and measures.
        """
        return self._sales({*columns, *self.slicers.conditions()}).select(*columns)

    def inventory(self, *columns: str) -> DataFrame:
        """Return `columns` at the inventory fact grain.

        Available columns: product attributes, `stock_date`, `year`, `month` and `stock_quantity`.
        """
        return self._inventory({*columns, *self.slicers.conditions()}).select(*columns)

    @abstractmethod
    def calendar(self) -> DataFrame:
        """Return the date dimension."""

    @abstractmethod
    def _sales(self, required_cols: set[str]) -> DataFrame:
        """Return the filtered sales rows with at least the required columns."""

    @abstractmethod
    def _inventory(self, required_cols: set[str]) -> DataFrame:
        """Return the filtered inventory rows with the required columns that apply to inventory."""
