"""Nightly incremental load from a source folder to the star schema, updating only data affected by new files."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from tillhouse.entities import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS, STORES, Entity
from tillhouse.incremental import tables
from tillhouse.incremental.batch import MergeBatch, merge_batch
from tillhouse.incremental.bronze import adopt_bronze, update_bronze
from tillhouse.incremental.facts import update_fact
from tillhouse.incremental.merges import (
    MERGE_FUNCTIONS,
    merge_silver_members,
    upsert_order_states,
    get_stored_order_states,
)
from tillhouse.operators.changes import get_post_images, get_pre_images
from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import salted_join
from tillhouse.plans.dimensions import (
    customer_dimension,
    product_dimension,
    store_dimension,
)
from tillhouse.plans.raw import land_changed_files
from tillhouse.plans.silver import (
    CURRENT_STATE_BUILDERS,
    clean,
    current_products,
    current_stores,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.files import is_entity_file
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw_scan import filter_by_files

logger = logging.getLogger(__name__)

_DIMENSION_FROM_BRONZE = {
    CUSTOMERS: (tables.DIM_CUSTOMER, customer_dimension),
    PRODUCTS: (
        tables.DIM_PRODUCT,
        lambda bronze: product_dimension(current_products(bronze)),
    ),
    STORES: (tables.DIM_STORE, lambda bronze: store_dimension(current_stores(bronze))),
}
MAINTAINED_TABLES = (
    tables.LOADED_FILES,
    *tables.BRONZE.values(),
    *tables.QUARANTINE.values(),
    *tables.WITHDRAWN.values(),
    *tables.SILVER_DIMENSION_TABLES.values(),
    tables.SILVER_ORDERS,
    tables.VOIDED_ORDERS,
    *[dimension for dimension, _ in _DIMENSION_FROM_BRONZE.values()],
    tables.DIM_DATE,
    tables.FACT_SALES,
)


def update_lake(lake: Lake, source: str, rebuild: bool = False) -> DataFrame:
    """Land, load and merge new or changed source files, and return the fact table's change log.

    The result matches a full refresh of the raw folder, even if a file was redelivered with different
    content, except that the date dimension never shrinks. Each step checkpoints its progress, so an interrupted
    run is safe to restart. The first run after a full refresh reloads no files, but performs a one-time
    repartitioning of the tables for merges. With ``rebuild``, all raw files are reloaded.
    """
    if rebuild or not all(
        lake.has_layout(table.name, table.partition_column)
        for table in MAINTAINED_TABLES
    ):
        logger.info("laying out all tables anew")
        with merge_batch(lake) as batch:
            batch.start_over(MAINTAINED_TABLES)
        if not rebuild:
            with merge_batch(lake) as batch:
                adopt_bronze(batch)
    land_changed_files(lake, source)
    update_bronze(lake)
    with merge_batch(lake) as batch:
        file_log = batch.unseen_changes(tables.LOADED_FILES, tables.FACT_SALES)
        if file_log is not None:
            run_concurrently(
                lake.spark,
                *[partial(_merge_files, batch, entity, file_log) for entity in ENTITIES]
            )
        return update_fact(batch)


def _merge_files(batch: MergeBatch, entity: Entity, file_log: DataFrame) -> None:
    """Merge rows from an entity's newly loaded files. An unchanged ingest timestamp means a metadata-only update."""
    bronze = tables.BRONZE[entity]
    if not batch.has(tables.FACT_SALES):
        _merge_rows(batch, entity, batch.stored(bronze))
        return
    file_changes = file_log.filter(is_entity_file(entity)).select(
        "file_path", "ingest_timestamp", "change_type"
    )
    loaded_files = batch.materialize(
        get_post_images(file_changes).subtract(get_pre_images(file_changes))
    )
    if loaded_files.isEmpty():
        return
    incoming_rows = _filter_by_source_files(
        batch.near(bronze, loaded_files), loaded_files
    )
    redelivered_files = get_pre_images(file_changes).join(
        loaded_files, "file_path", "left_semi"
    )
    if redelivered_files.isEmpty():
        _merge_rows(batch, entity, batch.materialize(incoming_rows))
    else:
        affected_rows = union_all(
            [
                incoming_rows,
                _filter_by_source_files(
                    batch.stored(tables.WITHDRAWN[entity]), redelivered_files
                ),
            ]
        )
        _recompute_from_bronze(
            batch,
            entity,
            batch.materialize(affected_rows.select(entity.id_column).distinct()),
        )


def _merge_rows(batch: MergeBatch, entity: Entity, incoming_rows: DataFrame) -> None:
    merges = [partial(MERGE_FUNCTIONS[entity], batch, incoming_rows)]
    if entity in tables.SILVER_DIMENSION_TABLES:
        merges.append(partial(merge_silver_members, batch, entity, incoming_rows))
    run_concurrently(batch.spark, *merges)


def _recompute_from_bronze(batch: MergeBatch, entity: Entity, ids: DataFrame) -> None:
    """Recompute the given ids from their full bronze history. The scan skips files outside their min/max range."""
    id_column = col(entity.id_column)
    min_id, max_id, has_null = ids.agg(
        F.min(id_column), F.max(id_column), bool_or(id_column.isNull())
    ).first()
    in_bounds = id_column.between(min_id, max_id) | (
        id_column.isNull() & lit(bool(has_null))
    )

    def filter_by_ids(df: DataFrame) -> DataFrame:
        return salted_join(
            df.filter(in_bounds), ids, ids.columns, "left_semi", nulls_match=True
        )

    def recompute_and_merge(
        table: tables.MergedTable, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        batch.merge(
            table,
            batch.materialize(filter_by_ids(batch.near(table, ids))),
            transform(history),
        )

    history = filter_by_ids(batch.stored(tables.BRONZE[entity]))
    if entity is ORDERS:
        upsert_order_states(
            batch, get_stored_order_states(batch, ids), clean(history, ORDERS)
        )
    else:
        history = batch.materialize(history)
        recompute_silver = partial(
            recompute_and_merge,
            tables.SILVER_DIMENSION_TABLES[entity],
            CURRENT_STATE_BUILDERS[entity],
        )
        run_concurrently(
            batch.spark,
            recompute_silver,
            partial(recompute_and_merge, *_DIMENSION_FROM_BRONZE[entity]),
        )


def _filter_by_source_files(df: DataFrame, files: DataFrame) -> DataFrame:
    return filter_by_files(df, files, column="source_file")
