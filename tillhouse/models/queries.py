"""Standalone entry points for each model. ``folder`` is an export or a lake, and is never written to."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    baskets,
    cancellations,
    demand,
    identities,
    recommendations,
    segments,
)
from tillhouse.plans.star import read_tables_unmaterialized, read_tables
from tillhouse.reports.customers import buyer_measures
from tillhouse.reports.sales import daily_store_sales

# Default train/test split: models evaluated on later orders train only on orders before this timestamp.
TRAINING_CUTOFF = datetime(2026, 4, 1, tzinfo=UTC)


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customer accounts by shared email addresses."""
    return identities.build_identity_clusters(
        *read_tables(spark, folder, "bronze.customers")
    )


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of two to four products that are frequently ordered together."""
    return baskets.frequent_product_sets(
        *read_tables(spark, folder, "silver.order_lines")
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_buyers(
        buyer_measures(*read_tables_unmaterialized(spark, folder, "silver.orders"))
    )


def order_cancellation_risk(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the cancellation probability of orders from ``cutoff`` onward, training on earlier orders."""
    tables = read_tables(
        spark, folder, "silver.orders", "gold.dim_product", "gold.dim_store"
    )
    return cancellations.predict_cancellation_risk(*tables, learn_before=cutoff)


def store_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual daily orders per store for the last four weeks."""
    orders, dim_store, dim_date = read_tables_unmaterialized(
        spark, folder, "silver.orders", "gold.dim_store", "gold.dim_date"
    )
    return demand.forecast_demand(
        daily_store_sales(orders, dim_store, dim_date), dim_date
    )


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five products per buyer that they had not purchased before ``cutoff``."""
    tables = read_tables(spark, folder, "silver.order_lines", "gold.dim_product")
    return recommendations.recommend_products(*tables, learn_before=cutoff)
