"""The eight tables of the star schema: six dimensions and two facts."""

from datetime import date

from starwright.functions.measures import CAPACITY, LITRES, MONEY
from starwright.operators.periods import DateRange
from starwright.storage.spec import Field, TableSpec

# Default date range of the shared calendar; a load can override it. Facts outside it are rejected.
CALENDAR = DateRange(date(2002, 1, 1), date(2009, 12, 31))

_PLACE_FIELDS = (
    Field("city", width=100),
    Field("state", width=100),
    Field("postal_code", width=20),
    Field("region", width=50),
)

# Geography is stored once per role, so reports have a single join path from a sale to each one.
DIM_CUSTOMER_GEO = TableSpec(
    "dim_customer_geo",
    (Field("customer_geo_key", "bigint"), *_PLACE_FIELDS),
    has_unknown_member=True,
)

DIM_SALE_GEO = TableSpec(
    "dim_sale_geo",
    (Field("sale_geo_key", "bigint"), *_PLACE_FIELDS),
    has_unknown_member=True,
)

DIM_DATE = TableSpec(
    "dim_date",
    (
        Field("date_key", "int"),
        Field("calendar_date", "date"),
        Field("year", "int"),
        Field("quarter", "int"),
        Field("month", "int"),
        Field("month_name", width=20),
        Field("day", "int"),
        Field("weekday_name", width=20),
        Field("is_holiday", "boolean"),
        Field("is_weekend", "boolean"),
    ),
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    (
        Field("product_key", "bigint"),
        Field("product_id", width=50),
        Field("detail", width=150),
        Field("category", width=50),
        Field("presentation", width=50),
        Field("container", width=50),
        Field("is_diet", "boolean"),
        Field("capacity_litres", CAPACITY),
    ),
)

DIM_EMPLOYEE = TableSpec(
    "dim_employee",
    (
        Field("employee_key", "bigint"),
        Field("employee_id", width=50),
        Field("full_name", width=150),
        Field("gender", width=1, required=False),
        Field("category", width=50, required=False),
        Field("hire_date", "date", required=False),
        Field("birth_date", "date", required=False),
        Field("education_level", width=50, required=False),
    ),
    has_unknown_member=True,
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    (
        Field("customer_key", "bigint"),
        Field("customer_id", width=50),
        Field("full_name", width=150),
        Field("birth_date", "date", required=False),
        Field("customer_type", width=20),
        Field("customer_geo_key", "bigint", parent=DIM_CUSTOMER_GEO.name),
    ),
    has_unknown_member=True,
)

# Grain: one row per product line. The three invoice amounts are invoice-level measures repeated
# on every line, so deduplicate to one row per invoice before summing them.
FACT_SALES = TableSpec(
    "fact_sales",
    (
        Field("sales_key", "bigint"),
        Field("date_key", "int", parent=DIM_DATE.name),
        Field("product_key", "bigint", parent=DIM_PRODUCT.name),
        Field("customer_key", "bigint", parent=DIM_CUSTOMER.name),
        Field("employee_key", "bigint", parent=DIM_EMPLOYEE.name),
        Field("sale_geo_key", "bigint", parent=DIM_SALE_GEO.name),
        Field("invoice_id", width=50),
        Field("units", "int"),
        Field("litres", LITRES),
        Field("unit_price", MONEY),
        Field("invoice_gross", MONEY),
        Field("invoice_discount", MONEY),
        Field("invoice_net", MONEY),
    ),
)

# Grain: one row per stock count. Stock levels are semi-additive: never sum them across days.
FACT_INVENTORY = TableSpec(
    "fact_inventory",
    (
        Field("inventory_key", "bigint"),
        Field("date_key", "int", parent=DIM_DATE.name),
        Field("product_key", "bigint", parent=DIM_PRODUCT.name),
        Field("stock_quantity", "int"),
    ),
)

TABLES = {
    spec.name: spec
    for spec in (
        DIM_CUSTOMER_GEO,
        DIM_SALE_GEO,
        DIM_DATE,
        DIM_PRODUCT,
        DIM_EMPLOYEE,
        DIM_CUSTOMER,
        FACT_INVENTORY,
        FACT_SALES,
    )
}
