"""Run each streaming job in isolation against an export, using a scratch lake.

The export is replayed in batches. After each batch, the stream is stopped and restarted from its
checkpoint. Each query returns the job's final output table.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CUSTOMERS, ORDERS, PRODUCTS, STORES
from tillhouse.incremental.merges import merge_entities
from tillhouse.incremental.tables import (
    DIM_CUSTOMER,
    FACT_SALES,
    SILVER_ORDERS,
    MergedTable,
)
from tillhouse.plans.star import Star
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.lake import Lake
from tillhouse.sources.packed import read_packed_folder
from tillhouse.sources.scratch import materialize
from tillhouse.streaming import alerts, totals
from tillhouse.streaming.bronze import stream_bronze
from tillhouse.streaming.replay import replay_feed, replay_files
from tillhouse.streaming.tables import stream_entity, stream_fact


def stream_bronze_orders(spark: SparkSession, export: str) -> DataFrame:
    """Ingest order files into the bronze table exactly once as they arrive."""
    lake = Lake.in_scratch(spark)
    for _ in replay_files(read_packed_folder(spark, export), lake.raw_folder):
        stream_bronze(lake, ORDERS).awaitTermination()
    return lake.read("bronze.orders").drop("batch_id")


def stream_silver_orders(spark: SparkSession, export: str) -> DataFrame:
    """Maintain the silver orders table from a stream of order changes."""
    lake = Lake.in_scratch(spark)
    for input_folder in replay_feed(Feeds.open(spark, export).orders):
        stream_entity(lake, input_folder, ORDERS).awaitTermination()
    return _read_table(lake, SILVER_ORDERS).drop("ingest_timestamp")


def stream_dim_customer(spark: SparkSession, export: str) -> DataFrame:
    """Maintain the customer dimension history from a stream of changes that may arrive out of order."""
    lake = Lake.in_scratch(spark)
    for input_folder in replay_feed(Feeds.open(spark, export).customers):
        stream_entity(lake, input_folder, CUSTOMERS).awaitTermination()
    return _read_table(lake, DIM_CUSTOMER)


def stream_fact_sales(spark: SparkSession, export: str) -> DataFrame:
    """Maintain the sales fact table by joining a stream of order changes to stored dimensions."""
    lake = Lake.in_scratch(spark)
    feeds = Feeds.open(spark, export)
    merge_entities(
        lake, {entity: feeds[entity] for entity in (CUSTOMERS, PRODUCTS, STORES)}
    )
    for input_folder in replay_feed(feeds.orders):
        stream_fact(lake, input_folder).awaitTermination()
    return _read_table(lake, FACT_SALES)


def stream_daily_region_sales(spark: SparkSession, export: str) -> DataFrame:
    """Maintain daily sales per region, correcting the totals when orders change, move or are voided."""
    lake = Lake.in_scratch(spark)
    dim_store = materialize(Star.open(spark, export).read("gold.dim_store"))
    for input_folder in replay_feed(Feeds.open(spark, export).orders):
        totals.stream_region_sales(lake, input_folder, dim_store).awaitTermination()
    return _read_table(lake, totals.DAILY_REGION_SALES)


def stream_hourly_status_counts(spark: SparkSession, export: str) -> DataFrame:
    """Count deduplicated status events per hour of event time."""
    lake = Lake.in_scratch(spark)
    for input_folder in replay_feed(Feeds.open(spark, export).orders):
        totals.stream_status_counts(lake, input_folder).awaitTermination()
    return _read_table(lake, totals.HOURLY_STATUS_COUNTS)


def stream_unshipped_orders(spark: SparkSession, export: str) -> DataFrame:
    """Flag orders that were neither shipped nor cancelled within seven days."""
    lake = Lake.in_scratch(spark)
    for input_folder in replay_feed(Feeds.open(spark, export).orders):
        alerts.stream_shipping_alerts(lake, input_folder).awaitTermination()
    return _read_table(lake, alerts.UNSHIPPED_ORDERS)


def _read_table(lake: Lake, table: MergedTable) -> DataFrame:
    return lake.read(table.name).drop(table.partition_column)
