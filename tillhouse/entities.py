"""File patterns and schemas for the four source entities in a retail export."""

import re
from dataclasses import dataclass
from typing import NamedTuple

LINEAGE_COLUMNS = ("source_file", "ingest_timestamp")


class Field(NamedTuple):
    """Mapping from a source field to its bronze column name and data type."""

    source_name: str
    column: str
    data_type: str = "string"


@dataclass(frozen=True)
class Entity:
    """A source entity. Its files are stored directly under the source subdirectory of the same name."""

    name: str
    feed: str
    file_glob: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def id_column(self) -> str:
        return self.fields[0].column

    @property
    def bronze_schema(self) -> str:
        business_columns_ddl = ", ".join(
            f"{field.column} {field.data_type}" for field in self.fields
        )
        return f"{business_columns_ddl}, source_file string, ingest_timestamp timestamp"

    @property
    def is_csv(self) -> bool:
        return self.file_glob.endswith(".csv")

    @property
    def path_pattern(self) -> str:
        """Regular expression for the relative paths of this entity's files."""
        filename_pattern = "[^/]*".join(
            re.escape(part) for part in self.file_glob.split("*")
        )
        return rf"\A{self.name}/{filename_pattern}\z"


# File patterns and header names match the retailer's export.
CUSTOMERS = Entity(
    name="customers",
    feed="customer_feed",
    file_glob="customers_*.csv",
    fields=(
        Field("CustomerID", "customer_id", "bigint"),
        Field("CustomerName", "customer_name"),
        Field("Email", "email"),
        Field("City", "city"),
        Field("State", "state"),
        Field("SignupDate", "signup_date"),
        Field("UpdatedDate", "updated_date"),
    ),
)
PRODUCTS = Entity(
    name="products",
    feed="product_feed",
    file_glob="products*.json",
    fields=(
        Field("ProductID", "product_id", "bigint"),
        Field("ProductName", "product_name"),
        Field("Category", "category"),
        Field("SubCategory", "sub_category"),
        Field("Price", "price", "double"),
        Field("SupplierID", "supplier_id", "bigint"),
        Field("UpdatedDate", "updated_date"),
    ),
)
STORES = Entity(
    name="stores",
    feed="store_feed",
    file_glob="stores.csv",
    fields=(
        Field("StoreID", "store_id", "bigint"),
        Field("StoreName", "store_name"),
        Field("City", "city"),
        Field("State", "state"),
        Field("Region", "region"),
    ),
)
ORDERS = Entity(
    name="orders",
    feed="order_feed",
    file_glob="orders_*.csv",
    fields=(
        Field("OrderID", "order_id", "bigint"),
        Field("CustomerID", "customer_id", "bigint"),
        Field("ProductID", "product_id", "bigint"),
        Field("StoreID", "store_id", "bigint"),
        Field("OrderDate", "order_date"),
        Field("Quantity", "quantity"),
        Field("UnitPrice", "unit_price"),
        Field("OrderStatus", "order_status"),
        Field("UpdatedDate", "updated_date"),
    ),
)

ENTITIES = (CUSTOMERS, PRODUCTS, STORES, ORDERS)
CSV_ENTITIES = tuple(entity for entity in ENTITIES if entity.is_csv)
DATED_ENTITIES = tuple(
    entity for entity in ENTITIES if "updated_date" in entity.columns
)
