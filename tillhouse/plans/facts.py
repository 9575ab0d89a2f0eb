"""The sales fact table: orders joined to their dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, struct, when

from tillhouse.functions.dates import date_key
from tillhouse.functions.keys import composite_key, surrogate_key
from tillhouse.functions.money import line_amount
from tillhouse.operators.history import as_of_join
from tillhouse.operators.skew import KeySample, salted_join
from tillhouse.plans.dimensions import CUSTOMER_VERSION_KEY

ORDER_GRAIN = ("order_id",)
LINE_GRAIN = ("order_id", "product_id")
DIMENSION_KEYS = ("customer_key", "product_key", "store_key", "date_key")
SALE_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "store_id",
    "order_date",
    "quantity",
    "unit_price",
    "order_status",
)


def sales_fact(
    orders: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_store: DataFrame,
    grain: Sequence[str] = ORDER_GRAIN,
) -> DataFrame:
    """Build exactly one fact row per stored silver order or order line, regardless of status.

    The customer key refers to the version valid when the order was placed. If a dimension has no match,
    the row is kept with a null key. The date dimension covers all order dates, so ``date_key`` needs
    no join.
    """
    sales = orders.select(*SALE_COLUMNS)
    sample = KeySample(sales)
    sales = with_customer_version(sales, dim_customer, "customer_key", grain=grain)
    sales = salted_join(
        sales,
        dim_product.select("product_id", "product_key"),
        ["product_id"],
        sample=sample,
    )
    sales = salted_join(
        sales, dim_store.select("store_id", "store_key"), ["store_id"], sample=sample
    )
    return sales.select(
        composite_key("order_id", "product_id").alias("sales_key"),
        *grain,
        "customer_key",
        "product_key",
        "store_key",
        date_key("order_date").alias("date_key"),
        "quantity",
        "unit_price",
        line_amount(col("quantity"), col("unit_price")).alias("sales_amount"),
        "order_status",
    )


def build_compact_sales_fact(
    orders: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_store: DataFrame,
) -> DataFrame:
    """Build the sales fact with natural keys in place of the hashed surrogate keys.

    Hashes dominate the row size and compress poorly. Shuffle these rows, and call ``with_hashed_keys`` last.
    """
    facts = sales_fact(
        orders,
        dim_customer.withColumn("customer_key", struct(*CUSTOMER_VERSION_KEY)),
        dim_product.withColumn("product_key", col("product_id")),
        dim_store.withColumn("store_key", col("store_id")),
        LINE_GRAIN,
    )
    return facts.withColumn("sales_key", col("product_id")).drop("product_id")


def with_hashed_keys(compact_facts: DataFrame) -> DataFrame:
    """Hash the natural keys from ``build_compact_sales_fact`` to produce the same rows as ``sales_fact``."""
    version_key = composite_key(
        *[f"customer_key.{column}" for column in CUSTOMER_VERSION_KEY]
    )
    return compact_facts.withColumns(
        {
            "sales_key": composite_key("order_id", "sales_key"),
            "customer_key": when(isnotnull("customer_key"), version_key),
            "product_key": surrogate_key("product_key"),
            "store_key": surrogate_key("store_key"),
        }
    )


def with_customer_version(
    orders: DataFrame,
    dim_customer: DataFrame,
    *columns: str,
    grain: Sequence[str] = ORDER_GRAIN,
) -> DataFrame:
    """Add ``columns`` of the customer version that was valid when each order was placed."""
    return as_of_join(
        orders,
        dim_customer,
        "customer_id",
        "order_date",
        columns,
        event_id=struct(*grain),
    )


def has_all_dimension_keys() -> Column:
    """Return a predicate that is true when all four dimension keys are non-null."""
    return expr(" AND ".join(f"{key} IS NOT NULL" for key in DIMENSION_KEYS))
