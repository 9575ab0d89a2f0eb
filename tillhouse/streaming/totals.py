"""Idempotent streaming aggregates that never double-count retried micro-batches or duplicates, however late."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, to_date, when, window
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import ORDERS
from tillhouse.functions.money import zero_if_null
from tillhouse.incremental.batch import merge_batch
from tillhouse.incremental.merges import add_to_totals, merge_orders
from tillhouse.incremental.tables import SILVER_ORDERS, define_yearly_table
from tillhouse.operators.changes import is_new_image
from tillhouse.operators.skew import salted_join
from tillhouse.plans.silver import clean
from tillhouse.sources.lake import Lake
from tillhouse.streaming.runner import read_feed_stream, start_stream

DAILY_REGION_SALES = define_yearly_table(
    "gold.daily_region_sales",
    "sales_date date, region string, orders bigint, sales_amount decimal(38,2), cancelled_amount decimal(38,2)",
    ("sales_date", "region"),
    moment="sales_date",
)
HOURLY_STATUS_COUNTS = define_yearly_table(
    "gold.hourly_status_counts",
    "window_start timestamp, window_end timestamp, order_status string, events bigint",
    ("window_start", "window_end", "order_status"),
    moment="window_start",
)


def stream_region_sales(
    lake: Lake, inbox: str, dim_store: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep ``gold.daily_region_sales`` current.

    Each batch is merged into ``silver.orders``, and only what that changes is counted: an order's old
    state is taken back from its old day and region, and its new state is added to the new ones.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with merge_batch(lake) as batch:
            merge_orders(batch, batch_df)
            changes_df = batch.unseen_changes(SILVER_ORDERS, DAILY_REGION_SALES)
            if changes_df is not None:
                add_to_totals(
                    batch,
                    DAILY_REGION_SALES,
                    _compute_region_deltas(changes_df, dim_store),
                    "orders",
                )

    return start_stream(
        lake,
        "daily_region_sales",
        read_feed_stream(lake, inbox, ORDERS),
        process_batch,
        every,
    )


def _compute_region_deltas(
    order_changes_df: DataFrame, dim_store: DataFrame
) -> DataFrame:
    sign = when(is_new_image(), 1).otherwise(-1)
    signed_amount = sign * col("order_amount")
    enriched_df = salted_join(
        order_changes_df, dim_store.select("store_id", "region"), ["store_id"]
    )
    return enriched_df.filter("order_date IS NOT NULL").select(
        to_date("order_date").alias("sales_date"),
        "region",
        sign.alias("orders"),
        zero_if_null(signed_amount).alias("sales_amount"),
        zero_if_null(when(col("order_status") == "Cancelled", signed_amount)).alias(
            "cancelled_amount"
        ),
    )


def stream_status_counts(
    lake: Lake, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Keep ``gold.hourly_status_counts`` current: distinct status events per hour of event time.

    The stream's state remembers every event and every count, and each batch stores the counts it changed.
    """
    status_df = clean(read_feed_stream(lake, inbox, ORDERS), ORDERS).select(
        "order_id", "order_status", "updated_date"
    )
    events_df = status_df.dropna(subset=["order_id", "updated_date"]).dropDuplicates()
    counts_df = events_df.groupBy(window("updated_date", "1 hour"), "order_status").agg(
        count("*").alias("events")
    )
    hourly_df = counts_df.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "order_status",
        "events",
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with merge_batch(lake) as batch:
            updates_df = batch.materialize(batch_df)
            batch.merge(
                HOURLY_STATUS_COUNTS,
                batch.matching(HOURLY_STATUS_COUNTS, updates_df),
                updates_df,
            )

    return start_stream(lake, "hourly_status_counts", hourly_df, process_batch, every)
