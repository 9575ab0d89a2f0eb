"""Access to the silver and gold tables used by audits, reports and models."""

from collections.abc import Callable
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import ENTITIES
from tillhouse.plans import dimensions, facts, silver
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.lake import read_table_folder
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import Location

# Maps each table to its transformation function and input tables.
_DERIVATIONS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "silver.customers": (silver.current_customers, ["bronze.customers"]),
    "silver.products": (silver.current_products, ["bronze.products"]),
    "silver.stores": (silver.current_stores, ["bronze.stores"]),
    "silver.orders": (silver.current_orders, ["bronze.orders"]),
    "silver.order_lines": (silver.current_order_lines, ["bronze.orders"]),
    "gold.dim_customer": (dimensions.customer_dimension, ["bronze.customers"]),
    "gold.dim_product": (dimensions.product_dimension, ["silver.products"]),
    "gold.dim_product_history": (dimensions.product_history, ["bronze.products"]),
    "gold.dim_store": (dimensions.store_dimension, ["silver.stores"]),
    "gold.dim_date": (dimensions.date_dimension, ["silver.orders"]),
    "gold.fact_sales": (
        facts.sales_fact,
        ["silver.orders", "gold.dim_customer", "gold.dim_product", "gold.dim_store"],
    ),
}
_COSTLY_TO_DERIVE = frozenset(
    {
        "silver.orders",
        "silver.order_lines",
        "gold.dim_customer",
        "gold.dim_product_history",
    }
)
# No load refreshes these tables, so a stored copy could be stale.
_ALWAYS_DERIVED = frozenset({"silver.order_lines", "gold.dim_product_history"})
_BRONZE_ENTITIES = {f"bronze.{entity.name}": entity for entity in ENTITIES}


class Star:
    """Resolve tables by name, reading them from the lake if stored and otherwise deriving them from the feeds.

    Large derived tables are materialized in scratch space, because most jobs sample them before a full read.
    With ``single_pass`` they remain lazy like the other tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        feeds: Feeds,
        lake_folder: str | None = None,
        single_pass: bool = False,
    ):
        self._spark = spark
        self._feeds = feeds.without_lineage()
        self._lake_folder = lake_folder
        self._kept = frozenset() if single_pass else _COSTLY_TO_DERIVE
        self._tables: dict[str, DataFrame] = {}
        self._locks = {table: Lock() for table in _DERIVATIONS}

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, single_pass: bool = False
    ) -> "Star":
        """Create a ``Star`` from ``folder``, which is either an export or a lake."""
        return cls(spark, Feeds.open(spark, folder), folder, single_pass)

    def read(self, table: str) -> DataFrame:
        """Read a table by name. Bronze tables are returned without lineage columns."""
        if table in _BRONZE_ENTITIES:
            return self._feeds[_BRONZE_ENTITIES[table]]
        with self._locks[table]:
            if table not in self._tables:
                self._tables[table] = self._stored_or_derived(table)
            return self._tables[table]

    def read_all(self, *tables: str) -> list[DataFrame]:
        """Read multiple tables concurrently."""
        return run_concurrently(
            self._spark, *[partial(self.read, table) for table in tables]
        )

    def stored(self, table: str) -> DataFrame | None:
        """Return the lake's stored copy of the table, even if stale, or ``None`` if there is none."""
        folder = f"{self._lake_folder}/{table.replace('.', '/')}"
        is_stored = self._lake_folder and any(Location(self._spark, folder).names())
        return read_table_folder(self._spark, folder) if is_stored else None

    def _stored_or_derived(self, table: str) -> DataFrame:
        if (
            table not in _ALWAYS_DERIVED
            and (stored_df := self.stored(table)) is not None
        ):
            return stored_df
        transform, input_tables = _DERIVATIONS[table]
        derived_df = transform(*self.read_all(*input_tables))
        return materialize(derived_df) if table in self._kept else derived_df


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read the named tables from an export or a lake."""
    return Star.open(spark, folder).read_all(*tables)


def read_tables_unmaterialized(
    spark: SparkSession, folder: str, *tables: str
) -> list[DataFrame]:
    """Like ``read_tables``, but skip materialization, for single-pass jobs that would not benefit from it."""
    return Star.open(spark, folder, single_pass=True).read_all(*tables)
