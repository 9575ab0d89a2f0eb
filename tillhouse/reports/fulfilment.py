"""Order fulfilment reports, built from the full history of order versions in bronze."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    to_date,
    when,
)

from tillhouse.entities import ORDERS
from tillhouse.functions.dates import seconds_between
from tillhouse.functions.money import line_amount, zero_if_null
from tillhouse.operators.dedup import first_per_key, latest_per_key
from tillhouse.operators.frames import union_all
from tillhouse.operators.ordered import OrderedGroups, previous_row
from tillhouse.operators.skew import KeySample, gather_unless_hot
from tillhouse.plans.silver import clean, is_valid_order

OPEN_STATUSES = ("Pending", "Confirmed", "Shipped")
MILESTONES = {
    "confirmed_at": "Confirmed",
    "shipped_at": "Shipped",
    "delivered_at": "Delivered",
    "cancelled_at": "Cancelled",
}


def order_milestones(bronze_orders: DataFrame) -> DataFrame:
    """Return when each order was placed and first reached each status. Unreported milestones are null."""
    milestone_aggs = [
        F.min(when(col("order_status") == status, col("updated_date"))).alias(column)
        for column, status in MILESTONES.items()
    ]
    orders = (
        gather_unless_hot(_clean_order_states(bronze_orders), ["order_id"])
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("placed_at"),
            *milestone_aggs,
            count_distinct("updated_date").alias("versions"),
        )
    )
    return orders.select(
        "order_id",
        "placed_at",
        *MILESTONES,
        seconds_between("placed_at", "shipped_at").alias("seconds_to_ship"),
        seconds_between("placed_at", "delivered_at").alias("seconds_to_deliver"),
        "versions",
    )


def status_transitions(bronze_orders: DataFrame) -> DataFrame:
    """Count the transitions between each pair of statuses and measure the time spent in the source status."""
    # Cleaning neither adds nor removes null statuses, so filter on the raw column, which is cheaper.
    states = _clean_order_states(bronze_orders.dropna(subset="order_status"))
    timelines = OrderedGroups(["order_id"], ["updated_date"], KeySample(states))
    updates = first_per_key(
        timelines.gather_unless_hot(states), ["order_id", "updated_date"]
    )
    updates = updates.select("order_id", "updated_date", "order_status")
    # An update with a null timestamp sorts first; it neither starts nor continues a status period.
    is_period_start = "updated_date IS NOT NULL AND (last.updated_date IS NULL OR last.order_status != order_status)"
    periods = (
        timelines.scan(updates, last=previous_row("order_status", "updated_date"))
        .filter(is_period_start)
        .drop("last")
    )
    transitions = timelines.scan(
        periods, previous=previous_row("order_status", "updated_date")
    ).filter("previous IS NOT NULL")
    seconds = seconds_between("previous.updated_date", "updated_date")
    return transitions.groupBy(
        expr("previous.order_status AS from_status"), expr("order_status AS to_status")
    ).agg(
        count("*").alias("transitions"),
        count_distinct("order_id").alias("orders"),
        avg(seconds).alias("mean_seconds"),
        F.max(seconds).alias("max_seconds"),
    )


def open_backlog(bronze_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return the count and value of orders in each open status at the end of every calendar day.

    Each order state emits a positive delta on its first day and a negative delta on the day it is superseded.
    The backlog is the running sum of these deltas, which avoids exploding orders into one row per day.
    """
    states = gather_unless_hot(
        _clean_order_states(bronze_orders), ["order_id"]
    ).withColumn("since", to_date("updated_date"))
    # Only the latest state per day matters, which also limits each order's window to one row per day.
    end_of_day_states = latest_per_key(states, ["order_id", "since"], "updated_date")
    is_open = (
        isnotnull("since") & is_valid_order() & col("order_status").isin(*OPEN_STATUSES)
    )
    deltas = (
        end_of_day_states.withColumn(
            "replaced",
            lead("since").over(Window.partitionBy("order_id").orderBy("since")),
        )
        .filter(is_open)
        .withColumn("value", line_amount(col("quantity"), col("unit_price")))
        .selectExpr(
            "order_status",
            "stack(2, since, 1, value, replaced, -1, -value) AS (snapshot_date, orders, amount)",
        )
        .dropna(subset="snapshot_date")
    )
    calendar = dim_date.select(
        col("full_date").alias("snapshot_date"),
        explode(lit(list(OPEN_STATUSES))).alias("order_status"),
        lit(True).alias("in_calendar"),
    )
    daily_deltas = (
        union_all([calendar, deltas])
        .groupBy("snapshot_date", "order_status")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("amount").alias("amount"),
            F.max("in_calendar").alias("in_calendar"),
        )
    )
    running_window = Window.partitionBy("order_status").orderBy("snapshot_date")
    backlog = daily_deltas.withColumns(
        {
            "open_orders": coalesce(F.sum("orders").over(running_window), lit(0)),
            "open_amount": zero_if_null(F.sum("amount").over(running_window)),
        }
    )
    return backlog.filter("in_calendar").select(
        "snapshot_date", "order_status", "open_orders", "open_amount"
    )


def _clean_order_states(bronze_orders: DataFrame) -> DataFrame:
    return (
        clean(bronze_orders, ORDERS).select(*ORDERS.columns).dropna(subset="order_id")
    )
