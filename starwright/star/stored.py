"""Star schema backed by a loaded warehouse."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, month

from starwright.functions.dates import date_from_key
from starwright.model.schema import DIM_CUSTOMER, DIM_DATE, FACT_INVENTORY, FACT_SALES
from starwright.model.typed import with_normalized_ids
from starwright.model.warehouse import Warehouse
from starwright.operators.lookups import Lookup, PartialBroadcastLookup
from starwright.operators.members import UNKNOWN_KEY
from starwright.session import run_concurrently
from starwright.star.base import ATTRIBUTES, Star, get_needed_attributes
from starwright.star.slicers import NO_SLICERS, Slicers
from starwright.storage.spec import TableSpec


class StoredStar(Star):
    """A star that reads only the selected year partitions and joins only required dimensions."""

    def __init__(self, warehouse: Warehouse, slicers: Slicers = NO_SLICERS) -> None:
        super().__init__(warehouse.spark, slicers)
        self._warehouse = warehouse

    def calendar(self) -> DataFrame:
        return self._warehouse.read(DIM_DATE.name)

    def _sales(self, required_cols: set[str]) -> DataFrame:
        return self._fact(FACT_SALES, "sale_date", required_cols)

    def _inventory(self, required_cols: set[str]) -> DataFrame:
        return self._fact(FACT_INVENTORY, "stock_date", required_cols)

    def _fact(
        self, spec: TableSpec, date_col: str, required_cols: set[str]
    ) -> DataFrame:
        fact_df = self.slicers.apply(
            self._warehouse.read(spec.name)
            .withColumn(date_col, date_from_key(col("date_key")))
            .withColumns({"year": col("partition_year"), "month": month(date_col)})
        )
        lookup_builders = [
            partial(self._dimension, dimension, required_cols)
            for dimension in ATTRIBUTES
            if dimension.key in spec.columns
            and get_needed_attributes(dimension, required_cols)
        ]
        joined_df = fact_df
        for lookup in run_concurrently(self.spark, *lookup_builders):
            joined_df = lookup.join(joined_df, probe=fact_df)
        return joined_df

    def _dimension(self, spec: TableSpec, required_cols: set[str]) -> Lookup:
        df = self._warehouse.read(spec.name).select(
            spec.key, *get_needed_attributes(spec, required_cols)
        )
        is_unknown = col(spec.key) == UNKNOWN_KEY
        normalized_df = with_normalized_ids(df.filter(~is_unknown)).unionByName(
            df.filter(is_unknown)
        )
        # Each partial broadcast doubles the fact table scans, so use one only for customers.
        lookup_cls = PartialBroadcastLookup if spec == DIM_CUSTOMER else Lookup
        return lookup_cls(self.slicers.apply(normalized_df), spec.key, live=True)
