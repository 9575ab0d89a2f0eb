"""Entry points that run each full-load job independently against an export, in a scratch lake.

Tables outside the full load can also be derived from a lake and written to any target ``lake``.
"""

import logging
from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.entities import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS, STORES, Entity
from tillhouse.operators.changes import classify_changes
from tillhouse.operators.frames import union_all
from tillhouse.plans import bronze, dimensions, facts, gold, raw, serving, silver
from tillhouse.plans.drills import (
    LOADED_TABLES,
    FailingLake,
    PlannedStop,
    StoppingLake,
    get_served_totals,
)
from tillhouse.plans.refresh import refresh_lake
from tillhouse.plans.replay import replay_quarantine
from tillhouse.plans.snapshots import SnapshotManager
from tillhouse.plans.star import Star, read_tables_unmaterialized, read_tables
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import DEFAULT_CUTOFF, Feeds
from tillhouse.sources.files import is_safe_relative_path
from tillhouse.sources.lake import Lake
from tillhouse.sources.packed import (
    create_landed_lake,
    create_partially_landed_lake,
    read_packed_folder,
    unpack_source,
)
from tillhouse.sources.scratch import materialize

logger = logging.getLogger(__name__)


def ingest_raw(spark: SparkSession, export: str) -> DataFrame:
    """Land all source files, overwriting copies from an earlier run, and return the raw inventory with hashes."""
    return raw.land_all_files(*create_partially_landed_lake(spark, export))


def ingest_raw_incremental(spark: SparkSession, export: str) -> DataFrame:
    """Resume an interrupted ingestion by copying only new and changed files, and return the action per file."""
    return raw.land_changed_files(*create_partially_landed_lake(spark, export))


def source_file_manifest(spark: SparkSession, export: str) -> DataFrame:
    """List every source file with its target table and the file it duplicates, if any."""
    lake = Lake.in_scratch(spark)
    # Files with unsafe paths cannot be unpacked, but still belong in the manifest.
    unsafe_files_df = read_packed_folder(spark, export).filter(~is_safe_relative_path())
    fingerprints_df = raw.fingerprint_source(
        lake, unpack_source(spark, export)
    ).unionByName(
        unsafe_files_df.selectExpr(
            "file_path",
            "length(file_bytes) AS size_bytes",
            "sha2(file_bytes, 256) AS sha256",
        )
    )
    return raw.write_manifest(lake, fingerprints_df)


def bronze_customers(spark: SparkSession, export: str) -> DataFrame:
    """Load the customer base and change files into one table with lineage."""
    return _load_bronze(spark, export, CUSTOMERS)


def bronze_products(spark: SparkSession, export: str) -> DataFrame:
    """Load the product JSON arrays into one table with lineage."""
    return _load_bronze(spark, export, PRODUCTS)


def bronze_stores(spark: SparkSession, export: str) -> DataFrame:
    """Load the store list into a table with lineage."""
    return _load_bronze(spark, export, STORES)


def bronze_orders(spark: SparkSession, export: str) -> DataFrame:
    """Load the order base and change files into one table with lineage."""
    return _load_bronze(spark, export, ORDERS)


def bronze_refresh(spark: SparkSession, export: str) -> DataFrame:
    """Load all four bronze tables and return the load results per file."""
    return bronze.refresh_bronze(create_landed_lake(spark, export))


def bronze_quarantine(spark: SparkSession, export: str) -> DataFrame:
    """Return every file and line rejected by the bronze load, with the rejection reason."""
    return bronze.collect_quarantine(create_landed_lake(spark, export))


def silver_customers(spark: SparkSession, export: str) -> DataFrame:
    """Return the latest cleaned record for each customer."""
    return _write_silver(spark, export, CUSTOMERS)


def silver_products(spark: SparkSession, export: str) -> DataFrame:
    """Return the latest cleaned record with a valid price for each product."""
    return _write_silver(spark, export, PRODUCTS)


def silver_stores(spark: SparkSession, export: str) -> DataFrame:
    """Return one cleaned record per store."""
    return _write_silver(spark, export, STORES)


def silver_orders(spark: SparkSession, export: str) -> DataFrame:
    """Return the latest cleaned record and amount per order, dropping orders whose latest record is invalid."""
    return _write_silver(spark, export, ORDERS)


def silver_refresh(spark: SparkSession, export: str) -> DataFrame:
    """Rebuild the four silver tables from the bronze tables, and return control totals."""
    lake = _build_bronze_lake(spark, export)
    silver.refresh_silver(lake)
    return silver.silver_control_totals(lake)


def dim_customer(spark: SparkSession, export: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with a validity period and hashed surrogate key per version."""
    dimension_df = dimensions.customer_dimension(Feeds.open(spark, export).customers)
    return Lake.in_scratch(spark).replace("gold.dim_customer", dimension_df)


def dim_customer_collapsed(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Build the customer dimension with consecutive unchanged versions collapsed."""
    collapsed_df = dimensions.collapse_customer_dimension(
        *read_tables(spark, folder, "gold.dim_customer")
    )
    return (lake or Lake.in_scratch(spark)).replace(
        "gold.dim_customer_collapsed", collapsed_df
    )


def dim_product(spark: SparkSession, export: str) -> DataFrame:
    """Build the current-state product dimension, with a hashed surrogate key."""
    return _write_gold(spark, export, "gold.dim_product")


def dim_product_history(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Build the product history from every version that has a timestamp and a valid price."""
    history_df = dimensions.product_history(Feeds.open(spark, folder).products)
    return (lake or Lake.in_scratch(spark)).replace(
        "gold.dim_product_history", history_df
    )


def dim_store(spark: SparkSession, export: str) -> DataFrame:
    """Build the store dimension, with a hashed surrogate key."""
    return _write_gold(spark, export, "gold.dim_store")


def dim_date(spark: SparkSession, export: str) -> DataFrame:
    """Build a contiguous date dimension covering the date range of the valid orders."""
    return Lake.in_scratch(spark).replace(
        "gold.dim_date", *read_tables_unmaterialized(spark, export, "gold.dim_date")
    )


def fact_sales(spark: SparkSession, export: str) -> DataFrame:
    """Build the sales fact at order grain, with date, product, store and point-in-time customer keys."""
    return _write_gold(spark, export, "gold.fact_sales")


def fact_sales_lines(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Build the sales fact at order-line grain, so that multi-product orders are counted in full."""
    inputs = read_tables(
        spark,
        folder,
        "silver.order_lines",
        "gold.dim_customer",
        "gold.dim_product",
        "gold.dim_store",
    )
    lines_df = facts.sales_fact(*inputs, grain=facts.LINE_GRAIN)
    return (lake or Lake.in_scratch(spark)).replace("gold.fact_sales_lines", lines_df)


def gold_refresh(spark: SparkSession, export: str) -> DataFrame:
    """Rebuild the star schema from stored bronze and silver tables, and return control totals."""
    return gold.gold_control_totals(_build_gold_lake(spark, export))


def publish_gold_views(
    spark: SparkSession, export: str, schema: str = serving.SERVING_SCHEMA
) -> DataFrame:
    """Create or replace the five views over the export's star schema in ``schema``, and describe them."""
    serving.publish_views(_build_gold_lake(spark, export), schema)
    return serving.describe_views(spark, schema)


def gold_smoke_queries(spark: SparkSession, export: str) -> DataFrame:
    """Preview ten rows of each serving view and count the fact table's rows."""
    lake = _build_gold_lake(spark, export)
    serving.publish_views(lake, lake.name)
    return serving.preview_views(spark, lake.name)


def gold_snapshot_publish(
    spark: SparkSession, export: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the serving views' totals at each stage of replacing a pre-``cutoff`` snapshot with a current one.

    Totals are captured after the initial publish, after a refresh interrupted before the fact table,
    after the retry, and after a rollback.
    """
    lake = Lake.in_scratch(spark)
    feeds = Feeds.open(spark, export)
    snapshots = SnapshotManager(lake, lake.name)

    def capture_totals(stage: str) -> DataFrame:
        return materialize(
            snapshots.served_totals().select(lit(stage).alias("stage"), "*")
        )

    snapshots.publish(Star(spark, feeds.loaded_before(cutoff)).read)
    snapshots.create_views()
    stage_totals = [capture_totals("first")]
    current_star = Star(spark, feeds)
    with suppress(PlannedStop):
        SnapshotManager(StoppingLake(lake, "snapshots.fact_sales"), lake.name).publish(
            current_star.read
        )
    stage_totals.append(capture_totals("stopped"))
    snapshots.publish(current_star.read)
    stage_totals.append(capture_totals("second"))
    snapshots.roll_back()
    stage_totals.append(capture_totals("rolled_back"))
    return union_all(stage_totals)


def full_refresh(spark: SparkSession, export: str) -> DataFrame:
    """Run the full load from source files to the star schema, and return the sales fact."""
    lake = Lake.in_scratch(spark)
    refresh_lake(lake, unpack_source(spark, export))
    return lake.read("gold.fact_sales").drop(gold.FACT_PARTITION_COLUMN)


def refresh_resume(spark: SparkSession, export: str) -> DataFrame:
    """Interrupt a full load during the silver task, resume it, and return each table's row count."""
    lake = Lake.in_scratch(spark)
    source = unpack_source(spark, export)
    with suppress(PlannedStop):
        refresh_lake(StoppingLake(lake, "silver.orders"), source)
    attempt_by_layer = refresh_lake(
        Lake(spark, lake.root, lake.name), source, resume=True
    )

    def count_rows(layer: str, name: str) -> DataFrame:
        return lake.read(f"{layer}.{name}").agg(
            lit(layer).alias("layer"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(attempt_by_layer[layer]).alias("finished_in_attempt"),
        )

    return union_all(count_rows(*table.split(".")) for table in LOADED_TABLES)


def refresh_failed_write(spark: SparkSession, export: str) -> DataFrame:
    """Inject one write failure per table into a refresh, and return the served totals before, on failure and after."""
    lake, stage_totals = Lake.in_scratch(spark), []

    def record_totals(stage: str, *tables: str) -> None:
        totals_df = union_all(
            get_served_totals(lake, table, lake.name) for table in tables
        )
        stage_totals.append(materialize(totals_df.withColumn("stage", lit(stage))))

    def on_failure(table: str, error: Exception) -> None:
        logger.warning(
            "writing %s failed with %s and is repeated", table, type(error).__name__
        )
        record_totals("failed", table)

    unpack_tasks = [
        partial(unpack_source, spark, export, folder)
        for folder in ("landed_files", "source_files")
    ]
    previous_source, current_source = run_concurrently(spark, *unpack_tasks)
    refresh_lake(lake, previous_source)
    serving.publish_views(lake, lake.name)
    record_totals("before", *LOADED_TABLES)
    refresh_lake(FailingLake(lake, on_failure), current_source)
    record_totals("after", *LOADED_TABLES)
    return union_all(stage_totals).select(
        "layer", "table_name", "stage", "row_count", "distinct_keys", "amount"
    )


def quarantine_replay(spark: SparkSession, export: str) -> DataFrame:
    """Replay the files that a full load rejected for header mismatches, and classify the change to each sale."""
    lake = Lake.in_scratch(spark)
    refresh_lake(lake, unpack_source(spark, export))
    before_df = materialize(
        lake.read("gold.fact_sales").drop(gold.FACT_PARTITION_COLUMN)
    )
    replay_quarantine(lake)
    return classify_changes(before_df, lake.read("gold.fact_sales"), ["order_id"])


def _load_bronze(spark: SparkSession, export: str, entity: Entity) -> DataFrame:
    return bronze.load_entity(create_landed_lake(spark, export, entity), entity).rows


def _build_bronze_lake(spark: SparkSession, export: str) -> Lake:
    lake = Lake.in_scratch(spark)
    for entity in ENTITIES:
        lake.attach(
            f"bronze.{entity.name}",
            f"{export}/{entity.feed}.parquet",
            entity.bronze_schema,
        )
    return lake


def _write_silver(spark: SparkSession, export: str, entity: Entity) -> DataFrame:
    silver_df = silver.write_silver(
        Lake.in_scratch(spark), entity, Feeds.open(spark, export)[entity]
    )
    return silver_df.drop("ingest_timestamp")


def _write_gold(spark: SparkSession, export: str, table: str) -> DataFrame:
    return Lake.in_scratch(spark).replace(table, Star.open(spark, export).read(table))


def _build_gold_lake(spark: SparkSession, export: str) -> Lake:
    lake = _build_bronze_lake(spark, export)
    silver.refresh_silver(lake, entities=(PRODUCTS, STORES, ORDERS))
    gold.refresh_gold(lake)
    return lake
