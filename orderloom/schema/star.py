"""The star schema: one fact table at order-line grain and six dimensions.

Parquet enforces no constraints, so primary keys, foreign keys, lengths and additivity are declared here
as metadata. The loader, the quality checks and the semantic layer all use these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum


class Additivity(Enum):
    """How a column may be aggregated."""

    ADDITIVE = "additive"
    AVERAGE_ONLY = "average only"
    DESCRIPTIVE = "descriptive"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints."""

    name: str
    sql_type: str
    max_length: int | None = None
    required: bool = False
    references: Table | None = None
    additivity: Additivity = Additivity.DESCRIPTIVE

    @property
    def scale(self) -> int:
        """The number of decimal places, or 0 for non-decimal types."""
        return int(self.sql_type.rstrip(")").partition(",")[2] or 0)


@dataclass(frozen=True, eq=False)
class Table:
    """A star schema table. Its first field is the primary key.

    ``grows`` indicates whether the row count scales with order volume. Jobs use it to decide
    whether to aggregate before a join. Broadcast decisions are based on measured size.
    """

    name: str
    fields: tuple[Field, ...]
    grows: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """All columns except the primary key."""
        return self.columns[1:]

    @property
    def foreign_keys(self) -> dict[str, Table]:
        return {
            field.name: field.references for field in self.fields if field.references
        }

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.sql_type}" for field in self.fields)


MONEY = "decimal(12,2)"
FRACTION = "decimal(6,4)"
COORDINATE = "decimal(9,6)"
UNKNOWN_ZIPCODE = -1

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", "bigint"),
        Field("full_date", "date", required=True),
        Field("year", "smallint", required=True),
        Field("quarter", "smallint", required=True),
        Field("month", "smallint", required=True),
        Field("month_name", "string", max_length=12, required=True),
        Field("day", "smallint", required=True),
        Field("day_of_week", "string", max_length=10, required=True),
        Field("is_weekend", "boolean", required=True),
    ),
)

DIM_CATEGORY = Table(
    "dim_category",
    (
        Field("category_id", "bigint"),
        Field("category_name", "string", max_length=100, required=True),
    ),
)

DIM_DEPARTMENT = Table(
    "dim_department",
    (
        Field("department_id", "bigint"),
        Field("department_name", "string", max_length=100, required=True),
    ),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        Field("customer_id", "bigint"),
        Field("customer_segment", "string", max_length=30),
        Field("customer_city", "string", max_length=100),
        Field("customer_state", "string", max_length=30),
        Field("customer_country", "string", max_length=50),
        Field("customer_zipcode", "int"),
    ),
    grows=True,
)

DIM_PRODUCT = Table(
    "dim_product",
    (
        Field("product_card_id", "bigint"),
        Field("product_name", "string", max_length=200),
        Field("product_price", MONEY),
        Field("product_status", "smallint"),
        Field("category_id", "bigint", references=DIM_CATEGORY),
    ),
)

DIM_ORDER = Table(
    "dim_order",
    (
        Field("order_id", "bigint"),
        Field("order_city", "string", max_length=100),
        Field("order_state", "string", max_length=100),
        Field("order_country", "string", max_length=100),
        Field("order_region", "string", max_length=50),
        Field("market", "string", max_length=30),
        Field("order_status", "string", max_length=30),
        Field("order_date", "timestamp_ntz"),
        Field("order_date_key", "bigint", references=DIM_DATE),
    ),
    grows=True,
)

FACT = Table(
    "fact_order_items",
    (
        Field("order_item_id", "bigint"),
        Field("order_id", "bigint", references=DIM_ORDER),
        Field("customer_id", "bigint", references=DIM_CUSTOMER),
        Field("product_card_id", "bigint", references=DIM_PRODUCT),
        Field("category_id", "bigint", references=DIM_CATEGORY),
        Field("department_id", "bigint", references=DIM_DEPARTMENT),
        Field("order_date_key", "bigint", references=DIM_DATE),
        Field("shipping_date_key", "bigint", references=DIM_DATE),
        Field("payment_type", "string", max_length=20),
        Field("shipping_mode", "string", max_length=30),
        Field("delivery_status", "string", max_length=30),
        Field("order_item_quantity", "int", additivity=Additivity.ADDITIVE),
        Field("order_item_product_price", MONEY, additivity=Additivity.AVERAGE_ONLY),
        Field("order_item_discount", MONEY, additivity=Additivity.ADDITIVE),
        Field("sales", MONEY, additivity=Additivity.ADDITIVE),
        Field("order_item_total", MONEY, additivity=Additivity.ADDITIVE),
        Field("order_item_profit", MONEY, additivity=Additivity.ADDITIVE),
        Field("days_shipping_real", "smallint", additivity=Additivity.AVERAGE_ONLY),
        Field(
            "days_shipping_scheduled", "smallint", additivity=Additivity.AVERAGE_ONLY
        ),
        Field("late_delivery_risk", "smallint", additivity=Additivity.AVERAGE_ONLY),
        Field("order_item_discount_rate", FRACTION, additivity=Additivity.AVERAGE_ONLY),
        Field("order_item_profit_ratio", FRACTION, additivity=Additivity.AVERAGE_ONLY),
        Field("store_latitude", COORDINATE),
        Field("store_longitude", COORDINATE),
    ),
    grows=True,
)

# In dependency order: each table comes after the tables it references.
DIMENSIONS = (
    DIM_DATE,
    DIM_CATEGORY,
    DIM_DEPARTMENT,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_ORDER,
)
STAR_TABLES = {table.name: table for table in (*DIMENSIONS, FACT)}

# Primary keys of the tables that scale with order volume.
HIGH_CARDINALITY_KEYS = {table.key for table in STAR_TABLES.values() if table.grows}

# A column has the same type in every table that contains it.
FIELDS = {field.name: field for table in STAR_TABLES.values() for field in table.fields}
