"""Sales reports by day, store, category and combinations of dimensions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    first,
    grouping_id,
    month,
    to_date,
    when,
    year,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import zero_if_null
from tillhouse.operators.calendar import explode_date_range, with_date_range
from tillhouse.operators.skew import KeySample, salted_join
from tillhouse.reports.measures import (
    order_count,
    safe_divide,
    sales_amount,
    sum_measures,
    units_sold,
)

CUBE_DIMENSIONS = ("year", "region", "category", "order_status")


def denormalize_sales(
    fact_sales: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_store: DataFrame,
) -> DataFrame:
    """Join each sale to its four dimensions. A null foreign key yields null attributes."""
    dimensions = {
        "date_key": dim_date.select(
            "date_key", "full_date", "year", "month", "day_name"
        ),
        "customer_key": dim_customer.selectExpr(
            "customer_key",
            "customer_id",
            "customer_name",
            "city AS customer_city",
            "state AS customer_state",
        ),
        "product_key": dim_product.select(
            "product_key", "product_id", "product_name", "category", "sub_category"
        ),
        "store_key": dim_store.select("store_key", "store_id", "store_name", "region"),
    }
    sample = KeySample(fact_sales)
    sales = fact_sales.select(
        "order_id",
        "order_status",
        "quantity",
        "unit_price",
        "sales_amount",
        *dimensions
    )
    for join_key, dimension in dimensions.items():
        sales = salted_join(sales, dimension, [join_key], sample=sample).drop(join_key)
    return sales


def daily_store_sales(
    orders: DataFrame, dim_store: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Aggregate orders, units and amount per store and calendar day, filling days without sales with 0."""
    stores = dim_store.select("store_id").dropna()
    date_spine = with_date_range(stores, dim_date).select(
        "store_id", explode_date_range().alias("sales_date")
    )
    daily_totals = orders.groupBy(
        "store_id", to_date("order_date").alias("sales_date")
    ).agg(order_count(), units_sold(), sales_amount())
    daily_sales = date_spine.join(daily_totals, ["store_id", "sales_date"], "left")
    return daily_sales.fillna(0, ["orders", "units"]).withColumn(
        "sales_amount", zero_if_null("sales_amount")
    )


def with_running_amounts(daily_sales: DataFrame) -> DataFrame:
    """Add trailing 7-day and month-to-date amounts. Expects one row per store and calendar day."""
    trailing_week_window = (
        Window.partitionBy("store_id").orderBy("sales_date").rowsBetween(-6, 0)
    )
    month_to_date_window = Window.partitionBy(
        "store_id", month_start("sales_date")
    ).orderBy("sales_date")
    return daily_sales.withColumns(
        {
            "trailing_7_day_amount": F.sum("sales_amount").over(trailing_week_window),
            "month_to_date_amount": F.sum("sales_amount").over(month_to_date_window),
        }
    )


def sales_cube(
    orders: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_store: DataFrame,
) -> DataFrame:
    """Aggregate sales and exact distinct buyers for every grouping set of year, region, category and status.

    ``rolled_up`` is the grouping id, which distinguishes subtotals from real nulls: it adds 8, 4, 2 and 1,
    in that order, for each rolled-up dimension. Only buyers linked to a customer version in the fact are counted.
    """
    sample = KeySample(orders)
    first_versions = dim_customer.groupBy("customer_id").agg(
        F.min("effective_start").alias("known_since")
    )
    sales = salted_join(orders, first_versions, ["customer_id"], sample=sample)
    sales = salted_join(
        sales,
        dim_product.select("product_id", "category"),
        ["product_id"],
        sample=sample,
    )
    sales = salted_join(
        sales, dim_store.select("store_id", "region"), ["store_id"], sample=sample
    )
    # Customer versions are contiguous, so an order matches one if and only if it does not predate the first.
    buyer = when(col("order_date") >= col("known_since"), col("customer_id")).alias(
        "buyer"
    )
    grouped_sales = sales.withColumn("year", year("order_date")).groupBy(
        *CUBE_DIMENSIONS, buyer
    )
    measures = ("orders", "units", "sales_amount")
    cube = (
        grouped_sales.agg(order_count(), units_sold(), sales_amount())
        .cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *sum_measures(*measures),
            count_distinct("buyer").alias("customers")
        )
    )
    return cube.select("rolled_up", *CUBE_DIMENSIONS, *measures, "customers")


def monthly_category_growth(orders: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Return each category's monthly sales, share of the month, and month-over-month and year-over-year growth."""
    dated_orders = orders.dropna(subset="order_date")
    by_product_month = dated_orders.groupBy(
        "product_id", month_start("order_date").alias("sales_month")
    )
    monthly_sales = (
        by_product_month.agg(order_count(), sales_amount())
        .join(dim_product.select("product_id", "category"), "product_id", "left")
        .groupBy("category", "sales_month")
        .agg(*sum_measures("orders", "sales_amount"))
    )
    category_window = Window.partitionBy("category").orderBy(
        year("sales_month") * 12 + month("sales_month")
    )

    def growth_rate(months_back: int) -> Column:
        prior_amount = first("sales_amount").over(
            category_window.rangeBetween(-months_back, -months_back)
        )
        return safe_divide("sales_amount", prior_amount) - 1

    return monthly_sales.withColumns(
        {
            "month_share": safe_divide(
                "sales_amount",
                F.sum("sales_amount").over(Window.partitionBy("sales_month")),
            ),
            "growth_on_month": growth_rate(1),
            "growth_on_year": growth_rate(12),
        }
    )
