"""Read the four bronze tables from a lake or an export.

An export is a folder of Parquet tables, including the feeds ``customer_feed``, ``product_feed``,
``store_feed`` and ``order_feed``.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.entities import (
    CUSTOMERS,
    LINEAGE_COLUMNS,
    ORDERS,
    PRODUCTS,
    STORES,
    Entity,
)
from tillhouse.session import use_utc
from tillhouse.sources.lake import Lake, table_format
from tillhouse.sources.storage import Location

# Default ingest timestamp at which jobs split the feeds into earlier and later batches.
DEFAULT_CUTOFF = datetime(2026, 7, 1, tzinfo=UTC)


class Feeds:
    """The full history of uncleaned records, accessed as ``feeds.orders`` or ``feeds[entity]``."""

    def __init__(self, read: Callable[[Entity], DataFrame]):
        self._read = read

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Feeds":
        """Open the feeds in ``folder``, which is either an export or a lake."""
        folder = Location(use_utc(spark), folder).require_folder()
        is_lake = Location(spark, f"{folder}/bronze").exists()

        def read_feed(entity: Entity) -> DataFrame:
            if is_lake:
                return _read_bronze_folder(
                    spark, f"{folder}/bronze/{entity.name}", entity
                )
            return spark.read.schema(entity.bronze_schema).parquet(
                f"{folder}/{entity.feed}.parquet"
            )

        return cls(read_feed)

    @classmethod
    def from_lake(cls, lake: Lake) -> "Feeds":
        """Create feeds that read a lake's bronze tables by name."""
        return cls(lambda entity: lake.read(f"bronze.{entity.name}"))

    def __getitem__(self, entity: Entity) -> DataFrame:
        return self._read(entity)

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS]

    @property
    def stores(self) -> DataFrame:
        return self[STORES]

    @property
    def orders(self) -> DataFrame:
        return self[ORDERS]

    def loaded_before(self, cutoff: datetime) -> "Feeds":
        return Feeds(
            lambda entity: self[entity].filter(col("ingest_timestamp") < cutoff)
        )

    def loaded_since(self, cutoff: datetime) -> "Feeds":
        return Feeds(
            lambda entity: self[entity].filter(col("ingest_timestamp") >= cutoff)
        )

    def without_lineage(self) -> "Feeds":
        """Drop the lineage columns, for jobs that would otherwise shuffle them only to break ties."""
        return Feeds(lambda entity: self[entity].drop(*LINEAGE_COLUMNS))


def _read_bronze_folder(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    # An empty partitioned Parquet table has no files to infer the schema from.
    storage_format = table_format(spark)
    schema = entity.bronze_schema if storage_format == "parquet" else None
    return spark.read.load(folder, storage_format, schema).select(
        *entity.columns, *LINEAGE_COLUMNS
    )
