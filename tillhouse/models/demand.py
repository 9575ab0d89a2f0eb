"""Daily order forecasts per store: an exponentially smoothed level times day-of-week seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    datediff,
    dayofweek,
    lit,
    try_divide,
)

from tillhouse.operators.calendar import with_date_range
from tillhouse.reports.measures import sum_measures
from tillhouse.sources.scratch import materialize

HORIZON_DAYS = 28
LEVEL_HALF_LIFE_DAYS = 42
# A store's own seasonality outweighs the chain-wide seasonality once it has this many orders.
CHAIN_SEASONALITY_WEIGHT = 3_000


def forecast_demand(
    daily_sales: DataFrame, dim_date: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Hold out the calendar's last ``horizon`` days, forecast them from earlier days, and return actuals and forecasts.

    ``daily_sales`` must have ``orders`` for every store and day. The model is a few weighted sums
    per store and weekday, so it needs no iterative fitting.
    """
    store_days = with_date_range(
        daily_sales.select("store_id", "sales_date", "orders"), dim_date
    )
    age = datediff("last_day", "sales_date") - horizon
    store_days = materialize(
        store_days.withColumns({"age": age, "weekday": dayofweek("sales_date")})
    )

    decay_weight = F.pow(0.5, col("age") / LEVEL_HALF_LIFE_DAYS)
    history = (
        store_days.filter("age >= 0")
        .groupBy("store_id", "weekday")
        .agg(
            *sum_measures("orders"),
            avg("orders").alias("daily_orders"),
            F.sum(decay_weight * col("orders")).alias("recent_orders"),
            F.sum(decay_weight).alias("recent_days"),
        )
    )
    forecasts = _forecast_by_weekday(history)
    return (
        store_days.filter("age < 0")
        .join(forecasts, ["store_id", "weekday"], "left")
        .selectExpr(
            "store_id",
            "sales_date",
            "orders AS actual_orders",
            "coalesce(forecast, 0D) AS forecast_orders",
        )
    )


def _forecast_by_weekday(history: DataFrame) -> DataFrame:
    chain_totals = history.groupBy("weekday").agg(
        F.sum("daily_orders").alias("chain_daily_orders")
    )
    store_window = Window.partitionBy("store_id")

    def share_of_week(column: str) -> Column:
        return coalesce(try_divide(column, F.sum(column).over(store_window)), lit(0.0))

    store_weight = F.sum("orders").over(store_window)
    seasonality = store_weight * share_of_week(
        "daily_orders"
    ) + CHAIN_SEASONALITY_WEIGHT * share_of_week("chain_daily_orders")
    level = try_divide(
        F.sum("recent_orders").over(store_window),
        F.sum(col("recent_days") * col("pattern")).over(store_window),
    )
    # The chain totals have one row per weekday, so they are safe to broadcast.
    with_seasonality = history.join(broadcast(chain_totals), "weekday").withColumn(
        "pattern", seasonality
    )
    return with_seasonality.select(
        "store_id", "weekday", (level * col("pattern")).alias("forecast")
    )
