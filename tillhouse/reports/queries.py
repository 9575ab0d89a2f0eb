"""Standalone entry points for the reports.

``folder`` is either a lake, whose stored tables are read, or an export, whose feeds are used to derive them.
Reports that build a mart write it to ``lake``, which defaults to a scratch lake.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.star import read_tables_unmaterialized, read_tables
from tillhouse.reports import (
    customers,
    estimates,
    fulfilment,
    products,
    restatements,
    sales,
)
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize


def sales_wide_export(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Denormalize the star schema into one table: each sale with its date, customer version, product and store."""
    fact, *dimensions = read_tables(
        spark,
        folder,
        "gold.fact_sales",
        "gold.dim_date",
        "gold.dim_customer",
        "gold.dim_product",
        "gold.dim_store",
    )
    sales_wide = sales.denormalize_sales(
        materialize(fact.drop("sales_key")), *dimensions
    )
    return (lake or Lake.in_scratch(spark)).replace("marts.sales_wide", sales_wide)


def daily_store_sales(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Build a gap-filled daily summary per store, with trailing 7-day and month-to-date amounts."""
    daily_sales = sales.daily_store_sales(
        *read_tables_unmaterialized(
            spark, folder, "silver.orders", "gold.dim_store", "gold.dim_date"
        )
    )
    return (lake or Lake.in_scratch(spark)).replace(
        "marts.daily_store_sales", sales.with_running_amounts(daily_sales)
    )


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales for every combination of year, region, category and status, with all subtotals."""
    return sales.sales_cube(
        *read_tables(
            spark,
            folder,
            "silver.orders",
            "gold.dim_customer",
            "gold.dim_product",
            "gold.dim_store",
        )
    )


def monthly_category_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales, share and growth per category."""
    return sales.monthly_category_growth(
        *read_tables_unmaterialized(spark, folder, "silver.orders", "gold.dim_product")
    )


def sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales as of every month-end close, and the amount restated by late-arriving changes."""
    return restatements.sales_restatements(Feeds.open(spark, folder).orders)


def top_products_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best-selling products per region and quarter."""
    return products.top_products(
        *read_tables(
            spark, folder, "silver.orders", "gold.dim_product", "gold.dim_store"
        )
    )


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every product by its contribution to sales."""
    return products.abc_classes(
        *read_tables_unmaterialized(spark, folder, "silver.orders", "gold.dim_product")
    )


def order_price_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each order's price with the list price as of its order date to find discounts and overcharges."""
    return products.compare_with_list_price(
        *read_tables(spark, folder, "silver.orders", "gold.dim_product_history")
    )


def customer_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return every change to a customer's name, email or location."""
    return customers.attribute_change_log(
        *read_tables(spark, folder, "gold.dim_customer")
    )


def customer_month_end_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers by state at each month end, including new customers and those who moved in."""
    return customers.month_end_snapshot(
        *read_tables_unmaterialized(spark, folder, "gold.dim_customer", "gold.dim_date")
    )


def sales_by_customer_state(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by the customer's state at order time and by their current state."""
    return customers.sales_by_state(
        *read_tables(spark, folder, "silver.orders", "gold.dim_customer")
    )


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(
        customers.buyer_measures(
            *read_tables_unmaterialized(spark, folder, "silver.orders")
        )
    )


def customer_order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Number each customer's orders, adding the time since the previous order and cumulative spend."""
    return customers.order_sequence(*read_tables(spark, folder, "silver.orders"))


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each monthly signup cohort that buys in each later month."""
    return customers.cohort_retention(
        *read_tables_unmaterialized(spark, folder, "silver.orders", "silver.customers")
    )


def fact_order_milestones(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Build a fulfilment fact table with the time each order first reached each status."""
    milestones = fulfilment.order_milestones(Feeds.open(spark, folder).orders)
    return (lake or Lake.in_scratch(spark)).replace(
        "marts.fact_order_milestones", milestones
    )


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts and durations of order status transitions, including invalid ones."""
    return fulfilment.status_transitions(Feeds.open(spark, folder).orders)


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and value of open orders at the end of every day."""
    return fulfilment.open_backlog(
        *read_tables_unmaterialized(spark, folder, "bronze.orders", "gold.dim_date")
    )


def approx_distinct_buyers(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate distinct buyers per region by day, month and year."""
    sketches = estimates.daily_buyer_sketches(
        *read_tables(spark, folder, "silver.orders", "gold.dim_store")
    )
    return estimates.estimate_distinct_buyers(
        (lake or Lake.in_scratch(spark)).replace("marts.daily_buyer_sketches", sketches)
    )


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per category and month."""
    return estimates.estimate_amount_percentiles(
        *read_tables(spark, folder, "silver.orders", "gold.dim_product")
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the order, customer, product and store ids that dominate the order feed and would skew its loads."""
    id_columns = ["order_id", "customer_id", "product_id", "store_id"]
    return estimates.find_heavy_hitters(Feeds.open(spark, folder).orders, id_columns)
