"""Incremental merges of bronze deliveries into the silver orders and the star schema.

The result matches a full refresh regardless of how rows are split across deliveries or the order in
which they arrive, except that the date dimension never shrinks. Merges are idempotent, and each
returns its table's change log.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.entities import (
    CUSTOMERS,
    DATED_ENTITIES,
    ORDERS,
    PRODUCTS,
    STORES,
    Entity,
)
from tillhouse.incremental.batch import MergeBatch, merge_batch
from tillhouse.incremental.facts import update_fact
from tillhouse.incremental.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    SILVER_DIMENSION_TABLES,
    SILVER_ORDERS,
    VOIDED_ORDERS,
    MergedTable,
)
from tillhouse.operators.dedup import first_per_key, latest_per_key
from tillhouse.operators.frames import union_all
from tillhouse.operators.sieve import bloom_semi_join, split_by_bloom_filter
from tillhouse.operators.skew import salted_join
from tillhouse.plans.dimensions import (
    build_customer_versions,
    product_dimension,
    store_dimension,
)
from tillhouse.plans.silver import (
    CURRENT_STATE_BUILDERS,
    clean,
    has_valid_price,
    is_valid_order,
    with_order_amount,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake


def merge_orders(batch: MergeBatch, delivery: DataFrame) -> DataFrame:
    """Insert, update and delete rows of ``silver.orders``.

    ``silver.voided_orders`` remembers the orders whose latest state is invalid, so that an older valid
    row which arrives afterwards cannot bring one back.
    """
    stored = get_stored_order_states(batch, delivery)
    return upsert_order_states(
        batch, stored, stored.unionByName(clean(delivery, ORDERS))
    )


def get_stored_order_states(batch: MergeBatch, orders: DataFrame) -> DataFrame:
    """Return the latest stored state, valid or voided, for each ``order_id`` in ``orders``."""
    if not batch.has(SILVER_ORDERS):
        return batch.stored(VOIDED_ORDERS)
    tables = (SILVER_ORDERS, VOIDED_ORDERS)
    valid_orders, voided_orders = run_concurrently(
        batch.spark, *[partial(batch.near, table, orders) for table in tables]
    )
    order_states = valid_orders.drop("order_amount").unionByName(voided_orders)
    return batch.materialize(bloom_semi_join(order_states, orders, ["order_id"]))


def upsert_order_states(
    batch: MergeBatch, stored: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Replace the ``stored`` order states with the latest record per order from the cleaned ``candidates``."""
    before_and_after = [
        stored,
        batch.materialize(latest_per_key(candidates, ["order_id"], "updated_date")),
    ]
    change_log, _ = run_concurrently(
        batch.spark,
        partial(
            batch.merge,
            SILVER_ORDERS,
            *[with_order_amount(df.filter(is_valid_order())) for df in before_and_after]
        ),
        partial(
            batch.merge,
            VOIDED_ORDERS,
            *[df.filter(~is_valid_order()) for df in before_and_after]
        ),
    )
    return change_log


def merge_silver_members(
    batch: MergeBatch, entity: Entity, delivery: DataFrame
) -> DataFrame:
    """Upsert rows into the silver customers, products or stores table."""
    table = SILVER_DIMENSION_TABLES[entity]
    before = batch.matching(table, delivery)
    candidates = before.unionByName(CURRENT_STATE_BUILDERS[entity](delivery))
    if entity in DATED_ENTITIES:
        return batch.merge(
            table, before, latest_per_key(candidates, table.keys, "updated_date")
        )
    return batch.merge(table, before, first_per_key(candidates, table.keys))


def merge_customers(batch: MergeBatch, delivery: DataFrame) -> DataFrame:
    """Add, close and split versions in ``gold.dim_customer``.

    The histories of the delivered customers are laid out anew, so a late change lands between its
    neighbours. No version disappears or changes its key.
    """
    before = batch.near(DIM_CUSTOMER, delivery)
    if batch.has(DIM_CUSTOMER):
        before, _ = split_by_bloom_filter(before, delivery, ["customer_id"])
        incoming_ids = delivery.select("customer_id").distinct()
        before = batch.materialize(
            salted_join(
                before, incoming_ids, ["customer_id"], "left_semi", nulls_match=True
            )
        )
    history = union_all(
        [
            before.withColumnRenamed("effective_start", "updated_date"),
            clean(delivery, CUSTOMERS),
        ]
    )
    return batch.merge(DIM_CUSTOMER, before, build_customer_versions(history))


def merge_products(batch: MergeBatch, delivery: DataFrame) -> DataFrame:
    """Insert and overwrite rows of ``gold.dim_product``. Rows without a valid price are ignored."""
    incoming = (
        clean(delivery, PRODUCTS).select(*PRODUCTS.columns).filter(has_valid_price())
    )
    before = batch.matching(DIM_PRODUCT, incoming)
    latest = latest_per_key(
        incoming.unionByName(before.drop("product_key")), ["product_id"], "updated_date"
    )
    return batch.merge(DIM_PRODUCT, before, product_dimension(latest))


def merge_stores(batch: MergeBatch, delivery: DataFrame) -> DataFrame:
    """Insert and overwrite rows of ``gold.dim_store``."""
    incoming = clean(delivery, STORES).select(*STORES.columns)
    before = batch.matching(DIM_STORE, incoming)
    deduplicated = first_per_key(
        incoming.unionByName(before.drop("store_key")), ["store_id"]
    )
    return batch.merge(DIM_STORE, before, store_dimension(deduplicated))


def add_to_totals(
    batch: MergeBatch, table: MergedTable, deltas: DataFrame, count_column: str
) -> DataFrame:
    """Apply signed ``deltas`` to an aggregate table, deleting rows whose ``count_column`` drops to 0."""
    sum_exprs = [
        F.sum(column).alias(column)
        for column in deltas.columns
        if column not in table.keys
    ]
    net_deltas = batch.materialize(deltas.groupBy(*table.keys).agg(*sum_exprs))
    before = batch.matching(table, net_deltas)
    after = (
        before.unionByName(net_deltas)
        .groupBy(*table.keys)
        .agg(*sum_exprs)
        .filter(col(count_column) > 0)
    )
    return batch.merge(table, before, after)


MERGE_FUNCTIONS = {
    CUSTOMERS: merge_customers,
    PRODUCTS: merge_products,
    STORES: merge_stores,
    ORDERS: merge_orders,
}


def merge_entities(
    lake: Lake, deliveries: Mapping[Entity, DataFrame]
) -> dict[Entity, DataFrame]:
    """Merge deliveries into the orders and dimensions only. The next ``merge_star`` call updates the fact table."""
    with merge_batch(lake) as batch:
        return _merge_deliveries(batch, deliveries)


def merge_star(lake: Lake, deliveries: Mapping[Entity, DataFrame]) -> DataFrame:
    """Merge deliveries into the orders and dimensions, then update the fact table and return its change log.

    On an empty lake, the first call performs the initial load.
    """
    with merge_batch(lake) as batch:
        _merge_deliveries(batch, deliveries)
        return update_fact(batch)


def _merge_deliveries(
    batch: MergeBatch, deliveries: Mapping[Entity, DataFrame]
) -> dict[Entity, DataFrame]:
    change_logs = run_concurrently(
        batch.spark,
        *[
            partial(MERGE_FUNCTIONS[entity], batch, df)
            for entity, df in deliveries.items()
        ]
    )
    return dict(zip(deliveries, change_logs, strict=True))
