"""Star schema storage that validates declared constraints before publishing."""

import warnings
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from starwright.functions.dates import date_key
from starwright.model.facts import SalesDimensions
from starwright.model.geography import to_sale_places
from starwright.model.products import STANDARD_RULES, ProductRules
from starwright.model.schema import (
    CALENDAR,
    DIM_CUSTOMER,
    DIM_CUSTOMER_GEO,
    DIM_DATE,
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    DIM_SALE_GEO,
    TABLES,
)
from starwright.model.typed import with_normalized_ids
from starwright.operators.constraints import measure_constraints, find_duplicate_keys
from starwright.operators.lookups import Lookup, PartialBroadcastLookup
from starwright.operators.members import UNKNOWN_KEY
from starwright.operators.periods import DateRange
from starwright.session import run_concurrently
from starwright.storage.catalog import find_namespaces, register_table
from starwright.storage.scratch import checkpoint
from starwright.storage.spec import TableSpec
from starwright.storage.store import Store

DUPLICATE_ID_POLICIES = ("all", "first", "error")

# Maps each session to the warehouse location its views read and the callback that recreates them.
_views: dict[SparkSession, tuple[str, Callable[["Warehouse"], None]]] = {}


class ConstraintViolation(Exception):
    """A load was not published because it would have left the star schema inconsistent."""


class ColumnWidthExceeded(UserWarning):
    """A load stored text exceeding its column width, as truncation could cause id collisions."""


class Warehouse(Store):
    """A store for the star schema, its auxiliary tables and its rejected rows.

    `repeated_ids` sets the policy for a fact row whose id matches several dimension rows: 'all'
    fans out to every match, 'first' uses the lowest surrogate key, and 'error' fails the load.
    The policy and the calendar persist across loads. After `publish`, `checks` holds the
    constraint metrics for the newly written rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        *,
        calendar: DateRange | None = None,
        repeated_ids: str | None = None,
        product_rules: ProductRules = STANDARD_RULES,
    ) -> None:
        super().__init__(spark, location)
        if calendar is not None:
            self.notes["calendar"] = [
                calendar.first.isoformat(),
                calendar.last.isoformat(),
            ]
        if repeated_ids is not None:
            if repeated_ids not in DUPLICATE_ID_POLICIES:
                raise ValueError(f"repeated_ids must be one of {DUPLICATE_ID_POLICIES}")
            self.notes["repeated ids"] = repeated_ids
        self.product_rules = product_rules
        self.checks: DataFrame | None = None
        self._published = self._folders()

    @property
    def calendar(self) -> DateRange:
        """The valid date range for facts."""
        stored_range = self.notes.get("calendar")
        return (
            DateRange(*map(date.fromisoformat, stored_range))
            if stored_range
            else CALENDAR
        )

    def members(self, spec: TableSpec) -> DataFrame:
        """Read a dimension, excluding its unknown member, which must never match a business key."""
        return self.read(spec.name).filter(col(spec.key) != UNKNOWN_KEY)

    def product_lookup(self) -> Lookup:
        """Build a lookup of product surrogate keys and capacities by normalized id."""
        products = self.members(DIM_PRODUCT).select(
            "product_id", "product_key", "capacity_litres"
        )
        return self._by_id(products, live=True)

    def sales_dimensions(self, live: bool = False) -> SalesDimensions:
        """Build the surrogate key lookups for sales lines. If `live`, no rows are materialized."""

        def build_customer_lookup() -> Lookup:
            geo_mapping = to_sale_places(
                self.members(DIM_CUSTOMER_GEO), self.members(DIM_SALE_GEO)
            )
            geo_keys = geo_mapping.select("customer_geo_key", "sale_geo_key")
            geo_lookup = Lookup(geo_keys, "customer_geo_key", live=live)
            customers = geo_lookup.join(self.members(DIM_CUSTOMER), "left")
            return self._by_id(
                customers.select("customer_id", "customer_key", "sale_geo_key"), live
            )

        employees = self.members(DIM_EMPLOYEE).select("employee_id", "employee_key")
        build_employee_lookup = partial(self._by_id, employees, live=True)
        return SalesDimensions(
            *run_concurrently(
                self.spark,
                self.product_lookup,
                build_customer_lookup,
                build_employee_lookup,
            )
        )

    def publish(self) -> None:
        """Validate pending changes, publish them atomically, and refresh the catalog and views.

        A missing required value or a key violation fails the load. Text exceeding its column width
        is stored untruncated with a warning, and the affected new rows are counted in
        `notes["overwide rows"]`.
        """
        if pending_tables := self._unchecked_rows():
            self._check(pending_tables)
        super().publish()
        previous_folders, self._published = self._published, self._folders()
        for namespace in find_namespaces(self, TABLES):
            for name, folders in self._published.items():
                if folders != previous_folders.get(name):
                    register_table(self, TABLES[name], namespace)
        location, define_views = _views.get(self.spark, (None, None))
        if location == self.location:
            define_views(self)

    def keep_views_current(self, define_views: Callable[["Warehouse"], None]) -> None:
        """Define the session's views and refresh them whenever it publishes to this location."""
        define_views(self)
        _views[self.spark] = self.location, define_views

    def _check(self, pending_tables: dict[TableSpec, DataFrame]) -> None:
        parent_names = {
            field.parent for spec in pending_tables for field in spec.foreign_keys
        }
        parents = {TABLES[name]: self._parent(name) for name in sorted(parent_names)}
        self.checks = checkpoint(measure_constraints(pending_tables, parents))
        metrics = self.checks.collect()
        if failures := [
            row.asDict()
            for row in metrics
            if row.distinct_keys < row.row_count
            or row.incomplete_rows
            or row.orphan_rows
        ]:
            raise ConstraintViolation(
                f"the load breaks declared constraints: {failures}"
            )
        width_violations = {
            row.table_name: row.overwide_rows for row in metrics if row.overwide_rows
        }
        self.notes["overwide rows"] = width_violations
        if width_violations:
            warnings.warn(
                f"rows with overwide text: {width_violations}",
                ColumnWidthExceeded,
                stacklevel=3,
            )

    def _parent(self, name: str) -> DataFrame:
        """Read a parent table, generating date keys if the date dimension is not stored yet."""
        if name == DIM_DATE.name and name not in self:
            return self.calendar.days(self.spark, "day").select(
                date_key("day").alias(DIM_DATE.key)
            )
        return self.read(name)

    def _by_id(self, members: DataFrame, live: bool) -> Lookup:
        """Build a lookup on the first column, a business id, applying the `repeated_ids` policy."""
        members, (id_column, *value_columns) = (
            with_normalized_ids(members),
            members.columns,
        )
        policy = self.notes.get("repeated ids", "all")
        if policy == "first":
            deduplicated_df = members.groupBy(id_column).agg(
                F.min(struct(*value_columns)).alias("first")
            )
            members = deduplicated_df.select(id_column, "first.*")
        elif policy == "error" and (
            duplicate := find_duplicate_keys(members, [id_column]).first()
        ):
            raise ConstraintViolation(
                f"a repeated id would multiply facts: {duplicate.asDict()}"
            )
        return (
            Lookup(members, id_column, live=True)
            if live
            else PartialBroadcastLookup(members, id_column)
        )

    def _folders(self) -> dict[str, set[str]]:
        return {
            name: set(self.tables[name]["folders"]) for name in TABLES if name in self
        }

    def _unchecked_rows(self) -> dict[TableSpec, DataFrame]:
        """Return newly written rows, plus existing rows whose date dimension has been replaced.

        Replacing any other dimension regenerates its keys, so no existing row may reference it.
        """
        previous_folders = self._published
        current_folders = self._folders()
        replaced_tables = {
            name
            for name in previous_folders
            if not previous_folders[name] <= current_folders.get(name, set())
        }
        pending_tables = {}
        for name, folders in current_folders.items():
            retained_folders = folders & previous_folders.get(name, set())
            replaced_parents = {
                field.parent for field in TABLES[name].foreign_keys
            } & replaced_tables
            if retained_folders and (
                rekeyed_parents := sorted(replaced_parents - {DIM_DATE.name})
            ):
                raise ConstraintViolation(
                    f"{name} holds old keys of {rekeyed_parents}; reload them together"
                )
            if replaced_parents:
                pending_tables[TABLES[name]] = self.read(name)
            elif folders != previous_folders.get(name):
                pending_tables[TABLES[name]] = self.read(
                    name, sorted(folders - retained_folders)
                )
        return pending_tables
