"""Incremental updates to the sales fact table and date dimension from the merged orders and dimensions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, to_date, unix_micros

from tillhouse.functions.dates import date_key
from tillhouse.incremental.batch import MergeBatch
from tillhouse.incremental.tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES,
    SILVER_ORDERS,
)
from tillhouse.operators.changes import as_inserts, get_post_images
from tillhouse.operators.frames import null_safe_semi_join, null_safe_join, union_all
from tillhouse.operators.skew import KeySample, salted_join
from tillhouse.plans.dimensions import date_dimension
from tillhouse.plans.facts import (
    SALE_COLUMNS,
    build_compact_sales_fact,
    with_hashed_keys,
)
from tillhouse.session import run_concurrently

_DIMENSIONS = {
    "customer_id": DIM_CUSTOMER,
    "product_id": DIM_PRODUCT,
    "store_id": DIM_STORE,
}


def update_fact(batch: MergeBatch) -> DataFrame:
    """Bring ``gold.fact_sales`` and ``gold.dim_date`` up to all merges so far; return the fact's change log.

    Only two kinds of order are linked anew: those that changed, and older ones for which a customer
    version, product or store has come or gone since they were linked.
    """
    order_changes = batch.unseen_changes(SILVER_ORDERS, FACT_SALES)
    if order_changes is None:
        order_changes = as_inserts(batch.stored(SILVER_ORDERS, []))
    orders_to_resolve = get_post_images(order_changes).select(*SALE_COLUMNS)

    change_logs = {
        id_column: batch.unseen_changes(table, FACT_SALES)
        for id_column, table in _DIMENSIONS.items()
    }
    dimension_changes = {
        id_column: change_log
        for id_column, change_log in change_logs.items()
        if change_log is not None
    }
    if dimension_changes and batch.has(FACT_SALES):
        affected_orders = _find_orders_to_rekey(
            batch.stored(SILVER_ORDERS).select(*SALE_COLUMNS), dimension_changes
        )
        rekey_only_orders = null_safe_join(
            affected_orders, order_changes.select("order_id"), ["order_id"], "left_anti"
        )
        orders_to_resolve = batch.materialize(
            orders_to_resolve.unionByName(rekey_only_orders)
        )

    def merge_sales() -> DataFrame:
        affected_keys = union_all([order_changes, orders_to_resolve]).select(
            "order_id", date_key("order_date").alias("date_key")
        )
        before, after = run_concurrently(
            batch.spark,
            partial(batch.matching, FACT_SALES, affected_keys),
            partial(_resolve_dimension_keys, batch, orders_to_resolve),
        )
        return batch.merge(FACT_SALES, before, after, with_hashed_keys)

    change_log, _ = run_concurrently(
        batch.spark,
        merge_sales,
        partial(_extend_date_dimension, batch, orders_to_resolve),
    )
    return change_log


def _find_orders_to_rekey(
    orders: DataFrame, dimension_changes: dict[str, DataFrame]
) -> DataFrame:
    """Return the orders whose dimension keys may be stale.

    A customer version only affects orders placed at or after its ``effective_start``. The min/max bounds
    of the changes are pushed down to the scan, so it can skip files whose orders are too old to be affected.
    """
    changed_members = {}
    in_bounds = lit(False)
    is_affected = lit(False)
    for id_column, change_log in dimension_changes.items():
        is_scd2 = "effective_start" in change_log.columns
        since = F.min("effective_start" if is_scd2 else lit(True)).alias(
            f"since_{id_column}"
        )
        members = (
            change_log.filter("change_type IN ('insert', 'delete')")
            .groupBy(id_column)
            .agg(since)
            .dropna()
        )
        earliest_start = (
            unix_micros(F.min(f"since_{id_column}")) if is_scd2 else lit(None)
        )
        min_id, max_id, start_micros = members.agg(
            F.min(id_column), F.max(id_column), earliest_start
        ).first()
        if min_id is None:
            continue
        changed_members[id_column] = members
        if is_scd2:
            is_recent = col("order_date") >= timestamp_micros(lit(start_micros))
            in_bounds |= col(id_column).between(min_id, max_id) & is_recent
            is_affected |= col("order_date") >= col(f"since_{id_column}")
        else:
            in_bounds |= col(id_column).between(min_id, max_id)
            is_affected |= col(f"since_{id_column}")
    orders = orders.filter(in_bounds)
    sample = KeySample(orders)
    for id_column, members in changed_members.items():
        orders = salted_join(orders, members, [id_column], sample=sample)
    return orders.filter(is_affected).select(*SALE_COLUMNS)


def _resolve_dimension_keys(batch: MergeBatch, orders: DataFrame) -> DataFrame:
    """Build compact fact rows for ``orders``, pre-filtering the dimensions as they are much larger than a delivery."""
    dim_customer, dim_product, dim_store = map(batch.current, _DIMENSIONS.values())
    if batch.has(FACT_SALES):
        customer_ids = orders.select("customer_id").distinct()
        effective_periods = dim_customer.select(
            "customer_id", "effective_start", "effective_end"
        )
        dim_customer = batch.materialize(
            salted_join(effective_periods, customer_ids, ["customer_id"], "left_semi")
        )
        dim_product = null_safe_semi_join(dim_product, orders, ["product_id"])
    return build_compact_sales_fact(orders, dim_customer, dim_product, dim_store)


def _extend_date_dimension(batch: MergeBatch, orders: DataFrame) -> DataFrame:
    dim_date = batch.stored(DIM_DATE)
    dates = dim_date.select("full_date").union(orders.select(to_date("order_date")))
    return batch.merge(DIM_DATE, dim_date, date_dimension(dates, "full_date"))
