"""Alerts for orders that were neither shipped nor cancelled within the shipping SLA."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import ORDERS
from tillhouse.incremental.batch import MergeBatch, merge_batch
from tillhouse.incremental.tables import define_id_block_table
from tillhouse.plans.silver import clean
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.streaming.runner import read_feed_stream, start_stream

SHIPPING_SLA_HOURS = 168
RESOLVING_STATUSES = ("Shipped", "Delivered", "Cancelled")

_ORDER_PROGRESS_SCHEMA = (
    "order_id bigint, placed_at timestamp, deadline timestamp, resolved_at timestamp"
)
AWAITING_DEADLINE = define_id_block_table(
    "silver.orders_awaiting_deadline", _ORDER_PROGRESS_SCHEMA, ("order_id",)
)
UNSHIPPED_ORDERS = define_id_block_table(
    "gold.unshipped_orders", f"{_ORDER_PROGRESS_SCHEMA}, alert string", ("order_id",)
)

_LATEST_UPDATE_KEY = "latest order update in microseconds"


def stream_shipping_alerts(
    lake: Lake, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Keep ``gold.unshipped_orders`` current.

    The clock is the latest update of any order. Once it passes an order's deadline, the order is
    flagged as 'still_open' or 'resolved_late', even if no further row of it arrives. The alert is
    withdrawn if a late row shows that the deadline was met.
    """
    order_events = clean(read_feed_stream(lake, inbox, ORDERS), ORDERS).filter(
        "order_id IS NOT NULL"
    )
    resolved_at = when(
        col("order_status").isin(*RESOLVING_STATUSES), col("updated_date")
    )
    order_progress = order_events.groupBy("order_id").agg(
        F.min("order_date").alias("placed_at"),
        F.min(resolved_at).alias("resolved_at"),
        F.max("updated_date").alias("updated_date"),
    )

    def process_batch(changed_orders: DataFrame, _: int) -> None:
        with merge_batch(lake) as batch:
            _update_alerts(batch, batch.materialize(changed_orders))

    return start_stream(lake, "unshipped_orders", order_progress, process_batch, every)


def _update_alerts(batch: MergeBatch, changed_orders: DataFrame) -> None:
    previous_max_time = lit(batch.notes.get(_LATEST_UPDATE_KEY)).cast("bigint")
    max_event_time = changed_orders.agg(
        greatest(unix_micros(F.max("updated_date")), previous_max_time)
    ).first()[0]
    batch.notes[_LATEST_UPDATE_KEY] = max_event_time

    deadline = expr(f"placed_at + INTERVAL {SHIPPING_SLA_HOURS} HOURS AS deadline")
    open_or_late = (
        changed_orders.select("order_id", "placed_at", deadline, "resolved_at")
        .filter("placed_at IS NOT NULL")
        .filter("resolved_at IS NULL OR resolved_at > deadline")
    )
    # Only orders from the last few days can be pending, so all of their deadlines are rechecked.
    pending = batch.stored(AWAITING_DEADLINE)
    candidates = pending.join(changed_orders, "order_id", "left_anti").unionByName(
        open_or_late
    )
    is_overdue = coalesce(unix_micros("deadline") < max_event_time, lit(False))
    alert = when(isnull("resolved_at"), "still_open").otherwise("resolved_late")
    overdue = candidates.filter(is_overdue).withColumn("alert", alert)
    run_concurrently(
        batch.spark,
        partial(
            batch.merge, AWAITING_DEADLINE, pending, candidates.filter(~is_overdue)
        ),
        lambda: batch.merge(
            UNSHIPPED_ORDERS, batch.matching(UNSHIPPED_ORDERS, changed_orders), overdue
        ),
    )
