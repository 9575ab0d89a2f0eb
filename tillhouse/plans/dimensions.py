"""The dimensions of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    month,
    quarter,
    weekofyear,
    year,
)

from tillhouse.entities import CUSTOMERS, PRODUCTS, STORES
from tillhouse.functions.dates import date_key
from tillhouse.functions.keys import composite_key, surrogate_key
from tillhouse.operators.calendar import get_date_range, explode_date_range
from tillhouse.operators.history import build_scd2_history, collapse_history
from tillhouse.plans.silver import clean, has_valid_price

CUSTOMER_ATTRIBUTES = ("customer_name", "email", "city", "state", "signup_date")
CUSTOMER_VERSION_KEY = ("customer_id", "effective_start")


def customer_dimension(bronze_customers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension. Reads bronze because it needs every historical record."""
    return build_customer_versions(clean(bronze_customers, CUSTOMERS))


def build_customer_versions(cleaned_customers: DataFrame) -> DataFrame:
    """Build one version per customer and distinct ``updated_date``, even if no attribute changed."""
    history = build_scd2_history(
        cleaned_customers.select(*CUSTOMERS.columns), "customer_id", "updated_date"
    )
    return history.select(
        composite_key(*CUSTOMER_VERSION_KEY).alias("customer_key"), "*"
    )


def collapse_customer_dimension(dim_customer: DataFrame) -> DataFrame:
    """Merge consecutive customer versions whose attributes are unchanged."""
    return collapse_history(dim_customer, "customer_id", CUSTOMER_ATTRIBUTES)


def product_dimension(silver_products: DataFrame) -> DataFrame:
    """Build the SCD Type 1 product dimension. The surrogate key depends only on the ID, so updates never change it."""
    return silver_products.select(
        surrogate_key("product_id").alias("product_key"), *PRODUCTS.columns
    )


def product_history(bronze_products: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history that the Type 1 dimension overwrites, from dated records with a valid price."""
    valid_products = (
        clean(bronze_products, PRODUCTS)
        .select(*PRODUCTS.columns)
        .filter(has_valid_price())
    )
    history = build_scd2_history(
        valid_products.dropna(subset=["product_id", "updated_date"]),
        "product_id",
        "updated_date",
    )
    return history.select(
        composite_key("product_id", "effective_start").alias("version_key"), "*"
    )


def store_dimension(silver_stores: DataFrame) -> DataFrame:
    """Build the SCD Type 1 store dimension. The surrogate key depends only on the ID."""
    return silver_stores.select(
        surrogate_key("store_id").alias("store_key"), *STORES.columns
    )


def date_dimension(rows: DataFrame, moment: str = "order_date") -> DataFrame:
    """Build one row per day from the earliest through the latest ``moment`` value. ``week`` is the ISO week."""
    date_column = "full_date"
    return (
        get_date_range(rows, moment)
        .select(explode_date_range().alias(date_column))
        .select(
            date_key(date_column).alias("date_key"),
            date_column,
            year(date_column).alias("year"),
            quarter(date_column).alias("quarter"),
            month(date_column).alias("month"),
            date_format(date_column, "MMMM").alias("month_name"),
            weekofyear(date_column).alias("week"),
            dayofmonth(date_column).alias("day"),
            date_format(date_column, "EEEE").alias("day_name"),
        )
    )
