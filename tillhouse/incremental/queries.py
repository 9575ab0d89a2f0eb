"""Standalone queries that run each merge against an export in a scratch lake.

Rows loaded before ``cutoff`` form the initial load; all later rows form the incremental batch to merge.
"""

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillhouse.entities import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS, STORES, Entity
from tillhouse.incremental import outcomes
from tillhouse.incremental.bronze import compact_bronze, update_bronze
from tillhouse.incremental.erasure import erase_dormant_customers
from tillhouse.incremental.merges import merge_entities, merge_star
from tillhouse.incremental.nightly import update_lake
from tillhouse.incremental.tables import FACT_SALES
from tillhouse.operators.skew import salted_join
from tillhouse.plans.dimensions import customer_dimension
from tillhouse.plans.raw import land_changed_files
from tillhouse.plans.silver import write_silver
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import DEFAULT_CUTOFF, Feeds
from tillhouse.sources.lake import Lake
from tillhouse.sources.packed import create_partially_landed_lake, unpack_source
from tillhouse.sources.scratch import materialize

DORMANCY_CUTOFF = datetime(2025, 9, 1, tzinfo=UTC)


def incremental_refresh(spark: SparkSession, export: str) -> DataFrame:
    """Run the nightly load on the previous and then the current source files, and return the sales fact table."""
    lake = Lake.in_scratch(spark)
    for packed_folder in ("landed_files", "source_files"):
        update_lake(lake, unpack_source(spark, export, packed_folder))
    return lake.read(FACT_SALES.name).drop(FACT_SALES.partition_column)


def bronze_orders_incremental(spark: SparkSession, export: str) -> DataFrame:
    """Load the landed order files, land the current source, then load only new or changed files."""
    lake, source = create_partially_landed_lake(spark, export)

    def count_rows_per_file(count_column: str) -> DataFrame:
        return (
            lake.read("bronze.orders")
            .groupBy("source_file")
            .agg(count("*").alias(count_column))
        )

    update_bronze(lake, [ORDERS])
    counts_before = materialize(count_rows_per_file("rows_before"))
    land_changed_files(lake, source)
    actions = update_bronze(lake, [ORDERS]).join(counts_before, "source_file", "left")
    return actions.join(
        count_rows_per_file("rows_after"), "source_file", "left"
    ).fillna(0)


def bronze_orders_compaction(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Return the order history with redelivered records deduplicated."""
    return compact_bronze(
        lake or Lake.in_scratch(spark), ORDERS, Feeds.open(spark, folder).orders
    )


def silver_orders_upsert(
    spark: SparkSession, export: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Upsert incremental order changes into silver orders, and return the merge action for each order."""
    return outcomes.classify_order_changes(
        *_merge_later_rows(spark, export, cutoff, ORDERS, "silver.orders")
    )


def dim_product_upsert(
    spark: SparkSession, export: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Upsert incremental product changes into the dimension, and return the merge action for each product."""
    return outcomes.classify_product_changes(
        *_merge_later_rows(spark, export, cutoff, PRODUCTS, "gold.dim_product")
    )


def dim_customer_merge(
    spark: SparkSession, export: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge incremental customer changes into the SCD Type 2 dimension, and return the action for each version."""
    return outcomes.classify_customer_version_changes(
        *_merge_later_rows(spark, export, cutoff, CUSTOMERS, "gold.dim_customer")
    )


def fact_sales_merge(
    spark: SparkSession, export: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge incremental rows from all four feeds into the star schema, and return the fact table's change log."""
    lake = Lake.in_scratch(spark)
    feeds = Feeds.open(spark, export)
    merge_star(lake, _select_feeds(feeds.loaded_before(cutoff), ENTITIES))
    return merge_star(lake, _select_feeds(feeds.loaded_since(cutoff), ENTITIES))


def fact_customer_rekey(
    spark: SparkSession, export: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Load all sales against the initial customer history, then rekey those affected by late-arriving changes."""
    lake = Lake.in_scratch(spark)
    feeds = Feeds.open(spark, export)
    merge_star(
        lake, {ORDERS: feeds.orders, CUSTOMERS: feeds.loaded_before(cutoff).customers}
    )
    customer_log = merge_entities(
        lake, {CUSTOMERS: feeds.loaded_since(cutoff).customers}
    )[CUSTOMERS]
    fact_log = merge_star(lake, {})
    return outcomes.find_rekeyed_sales(
        lake.read("silver.orders"),
        fact_log,
        lake.read("gold.dim_customer"),
        customer_log,
    )


def fact_month_backfill(
    spark: SparkSession, export: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge incremental orders into the month-partitioned fact table, and report which months were rewritten."""
    lake = Lake.in_scratch(spark)
    feeds = Feeds.open(spark, export)
    merge_star(
        lake,
        _select_feeds(feeds, (CUSTOMERS, PRODUCTS, STORES))
        | {ORDERS: feeds.loaded_before(cutoff).orders},
    )
    change_log = merge_star(lake, {ORDERS: feeds.loaded_since(cutoff).orders})
    return outcomes.summarize_month_rewrites(lake.read("gold.fact_sales"), change_log)


def dormant_customer_erasure(
    spark: SparkSession, export: str, cutoff: datetime = DORMANCY_CUTOFF
) -> DataFrame:
    """Erase the personal data of customers who were last active before ``cutoff``, and return all their versions."""
    lake = Lake.in_scratch(spark)
    feeds = Feeds.open(spark, export)
    run_concurrently(
        spark,
        partial(lake.replace, "bronze.customers", feeds.customers),
        partial(write_silver, lake, CUSTOMERS, feeds.customers),
        partial(write_silver, lake, ORDERS, feeds.orders),
        lambda: lake.replace("gold.dim_customer", customer_dimension(feeds.customers)),
    )
    customers = erase_dormant_customers(lake, cutoff)
    return salted_join(
        lake.read("gold.dim_customer"), customers, ["customer_id"], nulls_match=True
    )


def _select_feeds(feeds: Feeds, entities: Iterable[Entity]) -> dict[Entity, DataFrame]:
    return {entity: feeds[entity] for entity in entities}


def _merge_later_rows(
    spark: SparkSession, export: str, cutoff: datetime, entity: Entity, table: str
) -> tuple[DataFrame, DataFrame]:
    """Run the initial and incremental merges, and return the final table and the incremental change log."""
    lake = Lake.in_scratch(spark)
    feeds = Feeds.open(spark, export)
    merge_entities(lake, _select_feeds(feeds.loaded_before(cutoff), [entity]))
    change_logs = merge_entities(
        lake, _select_feeds(feeds.loaded_since(cutoff), [entity])
    )
    return lake.read(table), change_logs[entity]
