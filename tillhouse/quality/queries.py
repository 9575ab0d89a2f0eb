"""Standalone entry points for the data quality checks.

``folder`` is an export or a lake, or for the file checks an export or a source folder. It is never
modified. Checks that persist rows write to ``lake``, which defaults to a scratch lake.
"""

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date

from tillhouse.entities import CSV_ENTITIES, DATED_ENTITIES, ENTITIES, Entity
from tillhouse.operators.frames import union_all
from tillhouse.plans.star import Star, read_tables_unmaterialized, read_tables
from tillhouse.quality import feeds, files, histories, layers, links
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import DEFAULT_CUTOFF, Feeds
from tillhouse.sources.lake import Lake
from tillhouse.sources.packed import resolve_source_folder
from tillhouse.sources.scratch import materialize


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift in CSV headers before a load can misalign the columns."""
    return _check_source_files(spark, folder, files.check_headers)


def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each CSV column's type per file and per entity."""
    return _check_source_files(spark, folder, files.infer_types)


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw column for nulls, blanks, distinct values and length."""
    return _check_feeds(spark, folder, ENTITIES, feeds.profile_columns)


def standardize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Map every raw spelling to its standardized value, to show which values cleaning merges."""
    return _check_feeds(spark, folder, ENTITIES, feeds.map_spellings)


def cast_order_values(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the values of every raw order row, replacing unparseable ones with null and counting them."""
    return feeds.parse_order_values(Feeds.open(spark, folder).orders)


def strict_load_validation(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Pass each source file whose values all parse, and quarantine the rest."""
    validate = partial(feeds.gate_deliveries, lake or Lake.in_scratch(spark))
    return _check_feeds(spark, folder, DATED_ENTITIES, validate)


def version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids with conflicting records for the same timestamp."""
    return _check_feeds(spark, folder, ENTITIES, feeds.find_version_conflicts)


def delivery_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure late-arriving and out-of-order updates per ingest date."""
    return _check_feeds(spark, folder, DATED_ENTITIES, feeds.measure_lateness)


def delivery_volume_check(spark: SparkSession, folder: str) -> DataFrame:
    """Flag ingest dates on which a feed was missing, or its volume was far from the baseline for that weekday."""
    bronze = Feeds.open(spark, folder)
    ingest_times = union_all(
        bronze[entity].select("ingest_timestamp") for entity in DATED_ENTITIES
    )
    end_date = ingest_times.agg(to_date(F.max("ingest_timestamp"))).first()[0]
    return _check_feeds(
        spark,
        folder,
        DATED_ENTITIES,
        lambda bronze, _: feeds.check_volumes(bronze, end_date),
    )


def source_file_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Trace silver rows back to their source files, to show the impact of removing or archiving a file."""
    return _check_feeds(spark, folder, ENTITIES, layers.trace_files)


def order_grain_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much the fact table understates monthly sales by keeping one product per order."""
    return layers.measure_grain_shortfall(
        *read_tables_unmaterialized(
            spark, folder, "silver.orders", "silver.order_lines"
        )
    )


def silver_order_rejects(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """List every order row excluded from the silver table with its rejection reason."""
    rejects = layers.write_order_rejects(
        lake or Lake.in_scratch(spark), Feeds.open(spark, folder).orders
    )
    return rejects.drop("ingest_timestamp", "raw")


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile orders by month from bronze to the fact table, and fail on any mismatch."""
    bronze, silver, fact = read_tables(
        spark, folder, "bronze.orders", "silver.orders", "gold.fact_sales"
    )
    return layers.reconcile_layers(bronze, silver, materialize(fact.drop("sales_key")))


def unresolved_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List each unresolved dimension key in the sales fact table with its cause."""
    tables = read_tables(
        spark,
        folder,
        "gold.fact_sales",
        "silver.orders",
        "gold.dim_customer",
        "bronze.products",
    )
    return links.explain_unresolved_keys(*tables)


def star_integrity_audit(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Audit the current fact table's referential integrity against the dimensions as of ``cutoff``."""
    dimension_names = ["dim_customer", "dim_product", "dim_store", "dim_date"]
    star_at_cutoff = Star(spark, Feeds.open(spark, folder).loaded_before(cutoff))
    fact, dimensions = run_concurrently(
        spark,
        partial(Star.open(spark, folder).read, "gold.fact_sales"),
        partial(star_at_cutoff.read_all, *[f"gold.{name}" for name in dimension_names]),
    )
    return links.audit_star(fact, dict(zip(dimension_names, dimensions, strict=True)))


def dimension_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each customer and product history has no gaps or overlaps and ends in a single current version."""
    star = Star.open(spark, folder)

    def audit(name: str, id_column: str) -> DataFrame:
        history = star.stored(f"gold.{name}") or star.read(f"gold.{name}")
        return histories.audit_history(history, id_column).select(
            lit(name).alias("dimension"), "*"
        )

    audit_tasks = [
        partial(audit, "dim_customer", "customer_id"),
        partial(audit, "dim_product_history", "product_id"),
    ]
    return union_all(run_concurrently(spark, *audit_tasks))


def dim_inferred_members(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the dimensions and add inferred members for ids that orders reference before their master data arrives."""
    star = Star.open(spark, folder)
    lake = Lake.in_scratch(spark)

    def copy_table(table: str) -> DataFrame:
        return lake.replace(table, star.read(table))

    copy_tasks = [
        partial(copy_table, f"gold.dim_{name}") for name in links.MEMBER_DIMENSIONS
    ]
    orders, *_ = run_concurrently(
        spark, partial(star.read, "silver.orders"), *copy_tasks
    )
    return links.add_inferred_members(lake, orders)


def _check_source_files(
    spark: SparkSession,
    folder: str,
    check: Callable[[SparkSession, str, Entity], DataFrame],
) -> DataFrame:
    source = resolve_source_folder(spark, folder)
    return union_all(
        run_concurrently(
            spark, *[partial(check, spark, source, entity) for entity in CSV_ENTITIES]
        )
    )


def _check_feeds(
    spark: SparkSession,
    folder: str,
    entities: Iterable[Entity],
    check: Callable[[DataFrame, Entity], DataFrame],
) -> DataFrame:
    bronze = Feeds.open(spark, folder)

    def check_entity(entity: Entity) -> DataFrame:
        return check(bronze[entity], entity).select(lit(entity.feed).alias("feed"), "*")

    return union_all(
        run_concurrently(spark, *[partial(check_entity, entity) for entity in entities])
    )
