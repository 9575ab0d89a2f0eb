"""Approximate metrics from small mergeable sketches, where exact results would shuffle or sort every order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    struct,
    to_date,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.operators.frames import null_safe_join
from tillhouse.operators.skew import KeySample, salted_join
from tillhouse.reports.measures import order_count, sum_measures

# 2^14 one-byte registers give a standard error of 0.8%, using at most about 16 KB per sketch.
SKETCH_PRECISION = 14
PERIOD_FORMATS = ("yyyy-MM-dd", "yyyy-MM", "yyyy")
PERCENTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
# Amounts below this limit stay exact to the cent in the percentile sketch's floating-point representation.
_FLOAT_EXACT_LIMIT = 10**13


def daily_buyer_sketches(orders: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of buyers per region and day."""
    purchases = orders.dropna(subset=["customer_id", "order_date"])
    with_region = salted_join(
        purchases,
        dim_store.select("store_id", "region"),
        ["store_id"],
        sample=KeySample(orders),
    )
    return with_region.groupBy("region", to_date("order_date").alias("sales_date")).agg(
        order_count(),
        hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("buyer_sketch"),
    )


def estimate_distinct_buyers(daily_sketches: DataFrame) -> DataFrame:
    """Roll up the daily sketches into order counts and estimated distinct buyers per region by day, month and year."""
    periods = explode(
        array(*[date_format("sales_date", pattern) for pattern in PERIOD_FORMATS])
    )
    return (
        daily_sketches.withColumn("period", periods)
        .groupBy("region", "period")
        .agg(
            *sum_measures("orders"),
            hll_sketch_estimate(hll_union_agg("buyer_sketch")).alias("buyers"),
        )
    )


def estimate_amount_percentiles(orders: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate percentiles of order amount per category and month.

    Each percentile is an amount that occurs in its group.
    """
    group_keys = ["category", "sales_month"]
    sales = orders.select(
        "product_id", month_start("order_date").alias("sales_month"), "order_amount"
    )
    categories = dim_product.select("product_id", "category")
    sales = salted_join(
        sales.dropna(subset="sales_month"),
        categories,
        ["product_id"],
        sample=KeySample(orders),
    )
    estimates = percentile_approx(
        "order_amount", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    stats = sales.groupBy(*group_keys).agg(
        order_count(),
        F.min("order_amount").alias("min_amount"),
        F.max("order_amount").alias("max_amount"),
        estimates.alias("estimates"),
    )
    # Very large estimates lose precision in floating point, so join back to recover the exact amounts.
    amounts = sales.select(*group_keys, "order_amount")
    large_amounts = amounts.filter(col("order_amount") >= _FLOAT_EXACT_LIMIT).distinct()
    percentiles = [
        expr(
            f"coalesce(min(order_amount) FILTER (WHERE double(order_amount) = double(estimates[{index}])),"
            f" estimates[{index}]) AS {name}"
        )
        for index, name in enumerate(PERCENTILES)
    ]
    corrected = (
        null_safe_join(stats, large_amounts, group_keys, "left")
        .groupBy(*stats.columns)
        .agg(*percentiles)
    )
    return corrected.select(
        *group_keys, "orders", "min_amount", *PERCENTILES, "max_amount"
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_percent: int = 1
) -> DataFrame:
    """Find each column's values, including null, that occur in at least ``min_percent`` percent of the rows.

    The first pass finds a few hundred candidates in fixed memory with no false negatives; the second counts only those.
    """
    candidates = df.freqItems(list(columns), support=min_percent / 200).first()
    values = df.unpivot([], list(columns), "column_name", "key_value")
    candidates_sql = ", ".join(
        str(value) for items in candidates for value in items if value is not None
    )
    is_candidate = expr(
        f"key_value IS NULL OR key_value IN ({candidates_sql or 'NULL'})"
    )
    counts = values.groupBy(
        "column_name", when(is_candidate, struct("key_value")).alias("candidate")
    ).count()
    total_rows = F.sum("count").over(Window.partitionBy("column_name"))
    return (
        counts.withColumn("total_rows", total_rows)
        .filter(
            isnotnull("candidate")
            & (col("count") * 100 >= col("total_rows") * min_percent)
        )
        .select(
            "column_name",
            "candidate.key_value",
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
