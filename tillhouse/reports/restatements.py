"""Sales as of each month-end close, and restatements caused by late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, explode, expr

from tillhouse.entities import ORDERS
from tillhouse.functions.dates import month_range, month_start
from tillhouse.functions.money import TOTAL_TYPE, zero_if_null
from tillhouse.operators.dedup import latest_per_key, dedup_sort_order
from tillhouse.operators.skew import gather_unless_hot
from tillhouse.plans.silver import clean, is_valid_order, with_order_amount
from tillhouse.reports.measures import order_count, sales_amount, sum_measures


def sales_restatements(bronze_orders: DataFrame) -> DataFrame:
    """Return sales per order month as of the close of every month with a load, and their ``later_change``.

    Silver is not rebuilt for each close. An order state is current from its load month until the first
    month in which a higher-precedence state was loaded, so one pass finds all validity intervals.
    """
    load_month = month_start("ingest_timestamp")
    states = clean(bronze_orders, ORDERS).select(
        *ORDERS.columns, load_month.alias("known_from")
    )
    # Deduplicate to one state per order and load month, which bounds the window size.
    monthly_states = latest_per_key(
        gather_unless_hot(states, ["order_id"]),
        ["order_id", "known_from"],
        "updated_date",
    )
    precedence_window = Window.partitionBy("order_id").orderBy(
        *dedup_sort_order(monthly_states, ["order_id"], "updated_date")
    )
    higher_precedence_window = precedence_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    interval_totals = (
        monthly_states.withColumn(
            "replaced_in", F.min("known_from").over(higher_precedence_window)
        )
        .filter(
            "order_date IS NOT NULL AND (replaced_in IS NULL OR replaced_in > known_from)"
        )
        .filter(is_valid_order())
        .transform(with_order_amount)
        .groupBy(
            month_start("order_date").alias("order_month"), "known_from", "replaced_in"
        )
        .agg(order_count(), sales_amount())
    )
    close_months = bronze_orders.select(load_month.alias("close_month")).distinct()
    effective_months = month_range(
        col("known_from"), coalesce(add_months("replaced_in", -1), "last_close")
    )
    sales_at_close = (
        interval_totals.withColumn(
            "last_close", close_months.agg(F.max("close_month")).scalar()
        )
        .withColumn("close_month", explode(effective_months))
        .groupBy("close_month", "order_month", "last_close")
        .agg(*sum_measures("orders", "sales_amount"))
        .join(close_months, "close_month", "left_semi")
    )
    final_amount = F.sum(expr("if(close_month = last_close, sales_amount, NULL)")).over(
        Window.partitionBy("order_month")
    )
    return sales_at_close.withColumn(
        "later_change",
        (zero_if_null(final_amount) - col("sales_amount")).cast(TOTAL_TYPE),
    ).drop("last_close")
