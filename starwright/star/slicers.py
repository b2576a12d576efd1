"""The six slicers that filter every report."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower


@dataclass(frozen=True)
class Slicers:
    """Report filters. A row must match at least one value of every non-empty slicer.

    `product` is a case-insensitive substring match on the product detail. Inventory has no
    region or customer, so the `region` and `customer_type` slicers do not apply to it.
    """

    product: Sequence[str] = ()
    category: Sequence[str] = ()
    region: Sequence[str] = ()
    customer_type: Sequence[str] = ()
    container: Sequence[str] = ()
    year: Sequence[int] = ()

    def __post_init__(self) -> None:
        for name, values in vars(self).items():
            if isinstance(values, str | int):
                raise TypeError(
                    f"the {name} slicer takes a list of values, such as [{values!r}]"
                )

    def conditions(self) -> dict[str, Column]:
        """Return the filter condition for each active slicer, keyed by column name."""
        active = {name: values for name, values in vars(self).items() if values}
        matches = [
            lower("detail").contains(term.lower()) for term in active.pop("product", ())
        ]
        conditions = {name: col(name).isin(*values) for name, values in active.items()}
        if matches:
            conditions["detail"] = reduce(or_, matches)
        return conditions

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter `df` by the active slicers, skipping any whose column is missing."""
        for name, condition in self.conditions().items():
            if name in df.columns:
                df = df.filter(condition)
        return df


NO_SLICERS = Slicers()
