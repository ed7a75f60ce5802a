"""The sales data model: the fields of the flat extract and the four tables it is normalized into.

Validation, upserts, cascades and table creation are all driven by these declarations.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ID_TYPE = LongType()
COUNT_TYPE = IntegerType()
TEXT = StringType()
DATE = DateType()
MONEY_TYPE = DecimalType(10, 2)
MONEY_SUM_TYPE = DecimalType(20, 2)
WIDE_MONEY_TYPE = DecimalType(38, 2)

# DataFrames for the four tables, keyed by table name.
Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class Field:
    """A column with its type and constraints. Derived fields are computed on load, not read."""

    name: str
    data_type: DataType
    required: bool = False
    max_length: int | None = None
    derived: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def source_columns(self) -> list[str]:
        """The columns that are copied from the extract."""
        return [field.name for field in self.fields if not field.derived]


@dataclass(frozen=True)
class ForeignKey:
    """A child column referencing the parent's primary key of the same name. Key updates cascade."""

    child: Table
    parent: Table
    on_delete: Literal["restrict", "cascade"]

    @property
    def column(self) -> str:
        return self.parent.key

    @property
    def name(self) -> str:
        return f"{self.child.name}.{self.column}"


CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", ID_TYPE, required=True),
        Field("first_name", TEXT, max_length=100),
        Field("last_name", TEXT, max_length=100),
        Field("email", TEXT, max_length=150),
        Field("gender", TEXT, max_length=50),
        Field("age_range", TEXT, max_length=20),
        Field("country", TEXT, max_length=100),
        Field("signup_date", DATE),
    ),
)
PRODUCTS = Table(
    "products",
    (
        Field("product_id", ID_TYPE, required=True),
        Field("product_name", TEXT, max_length=255),
        Field("category", TEXT, max_length=100),
        Field("brand", TEXT, max_length=100),
        Field("color", TEXT, max_length=50),
        Field("size", TEXT, max_length=20),
        Field("catalog_price", MONEY_TYPE),
        Field("cost_price", MONEY_TYPE),
    ),
)
SALES = Table(
    "sales",
    (
        Field("sale_id", ID_TYPE, required=True),
        Field("sale_date", DATE, required=True),
        Field("customer_id", ID_TYPE, required=True),
        Field("channel", TEXT, max_length=100),
        Field("channel_campaigns", TEXT, max_length=100),
        Field("total_amount", MONEY_TYPE, derived=True),
    ),
)
SALE_ITEMS = Table(
    "sale_items",
    (
        Field("item_id", ID_TYPE, required=True),
        Field("sale_id", ID_TYPE, required=True),
        Field("product_id", ID_TYPE, required=True),
        Field("quantity", COUNT_TYPE, required=True),
        Field("unit_price", MONEY_TYPE, required=True),
        Field("original_price", MONEY_TYPE),
        Field("discount_applied", MONEY_TYPE),
        Field("discount_percent", TEXT, max_length=10),
        Field("item_total", MONEY_TYPE, required=True),
    ),
)

# Write order for a load: parent tables come before their children.
TABLES = (CUSTOMERS, PRODUCTS, SALES, SALE_ITEMS)
PARENT_TABLES = (CUSTOMERS, PRODUCTS, SALES)

SALE_CUSTOMER_FK = ForeignKey(SALES, CUSTOMERS, on_delete="restrict")
SALE_ITEM_SALE_FK = ForeignKey(SALE_ITEMS, SALES, on_delete="cascade")
SALE_ITEM_PRODUCT_FK = ForeignKey(SALE_ITEMS, PRODUCTS, on_delete="restrict")
FOREIGN_KEYS = (SALE_CUSTOMER_FK, SALE_ITEM_SALE_FK, SALE_ITEM_PRODUCT_FK)

# The header of the flat extract, which has one row per line item.
SOURCE_COLUMNS = (
    "item_id",
    "sale_id",
    "sale_date",
    "channel",
    "channel_campaigns",
    *CUSTOMERS.columns,
    *PRODUCTS.columns,
    "quantity",
    "unit_price",
    "original_price",
    "discount_applied",
    "discount_percent",
    "discounted",
    "item_total",
    "order_note",
)
DATE_COLUMNS = ("sale_date", "signup_date")

# The columns of a line item joined to its sale, customer and product.
JOINED_COLUMNS = (
    *SALE_ITEMS.columns,
    *SALES.attributes,
    *CUSTOMERS.attributes,
    *PRODUCTS.attributes,
)
LOADED_COLUMNS = tuple(name for name in JOINED_COLUMNS if name in SOURCE_COLUMNS)

FIELDS = {
    **{field.name: field for table in TABLES for field in table.fields},
    "discounted": Field("discounted", COUNT_TYPE),
    "order_note": Field("order_note", TEXT),
}


def get_foreign_keys(child: Table) -> list[ForeignKey]:
    """Return the foreign keys declared by ``child``."""
    return [foreign_key for foreign_key in FOREIGN_KEYS if foreign_key.child == child]


def build_table_schema(table: Table) -> StructType:
    """Build the table's Spark schema, with constraints as column metadata (preserved in Parquet)."""
    foreign_keys = {
        foreign_key.column: foreign_key for foreign_key in get_foreign_keys(table)
    }
    schema = StructType()
    for field in table.fields:
        constraints = {
            "primary_key": field.name == table.key,
            "required": field.required,
        }
        if field.max_length:
            constraints["max_length"] = field.max_length
        if foreign_key := foreign_keys.get(field.name):
            constraints["parent_table"] = foreign_key.parent.name
            constraints["on_delete"] = foreign_key.on_delete
        schema.add(field.name, field.data_type, metadata=constraints)
    return schema


def build_source_fields(as_text: tuple[str, ...]) -> list[StructField]:
    """Return the extract's fields with their declared types, or as strings if in ``as_text``."""
    return [
        StructField(name, TEXT if name in as_text else FIELDS[name].data_type)
        for name in SOURCE_COLUMNS
    ]
