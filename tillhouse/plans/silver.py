"""Silver layer: the current state of each customer, product, store and order, typed and standardized.

When rows share a key's latest timestamp, ties are broken by the remaining columns in schema order, with
lineage columns last, so deduplication is deterministic regardless of input order.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit

from tillhouse.entities import (
    CUSTOMERS,
    ENTITIES,
    LINEAGE_COLUMNS,
    ORDERS,
    PRODUCTS,
    STORES,
    Entity,
)
from tillhouse.functions.money import line_amount, to_price, total
from tillhouse.functions.text import lower_cased, title_cased, trimmed
from tillhouse.functions.values import read_int, read_price, read_time
from tillhouse.operators.cleaning import CleaningRule, standardize
from tillhouse.operators.dedup import first_per_key, latest_per_key
from tillhouse.operators.frames import union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.lake import Lake

# A column is cleaned the same way in every table that has it.
TEXT_RULES: dict[str, CleaningRule] = {
    "customer_name": trimmed,
    "product_name": trimmed,
    "store_name": trimmed,
    "email": lower_cased,
    "city": title_cased,
    "state": title_cased,
    "region": title_cased,
    "category": title_cased,
    "sub_category": title_cased,
    "order_status": title_cased,
}
TYPE_RULES: dict[str, CleaningRule] = {
    "order_date": read_time,
    "signup_date": read_time,
    "updated_date": read_time,
    "quantity": read_int,
    "unit_price": read_price,
    "price": to_price,
}
CONTROL_AMOUNTS = {PRODUCTS: "price", ORDERS: "order_amount"}


def rules_for(
    entity: Entity, rules: dict[str, CleaningRule]
) -> dict[str, CleaningRule]:
    return {column: rules[column] for column in entity.columns if column in rules}


def clean(bronze: DataFrame, entity: Entity, strict: bool = False) -> DataFrame:
    """Cast and standardize every bronze row, preserving any lineage columns.

    Unparseable values become null, or fail the job if ``strict`` is set.
    """
    lineage_cols = [column for column in LINEAGE_COLUMNS if column in bronze.columns]
    return standardize(
        bronze.select(*entity.columns, *lineage_cols),
        rules_for(entity, TEXT_RULES | TYPE_RULES),
        strict,
    )


def has_valid_price() -> Column:
    return expr("coalesce(price > 0, false)")


def is_valid_order() -> Column:
    return expr("coalesce(quantity > 0 AND unit_price > 0, false)")


def with_order_amount(orders: DataFrame) -> DataFrame:
    """Add ``order_amount`` after the business columns."""
    extra_cols = [column for column in orders.columns if column not in ORDERS.columns]
    amount = line_amount(col("quantity"), col("unit_price"))
    return orders.select(*ORDERS.columns, amount.alias("order_amount"), *extra_cols)


def current_customers(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Return the latest record for each customer."""
    return latest_per_key(
        clean(bronze, CUSTOMERS, strict), ["customer_id"], "updated_date"
    )


def current_products(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Return each product's latest record with a positive price, falling back to an older record if needed."""
    valid_df = clean(bronze, PRODUCTS, strict).filter(has_valid_price())
    return latest_per_key(valid_df, ["product_id"], "updated_date")


def current_stores(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Deduplicate stores by ID. The store list has no timestamps, so ties are broken by column values."""
    return first_per_key(clean(bronze, STORES, strict), ["store_id"])


def current_orders(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Return each order's latest record, dropping the order unless that record has a positive quantity and price."""
    return _latest_valid_orders(clean(bronze, ORDERS, strict), ["order_id"])


def current_order_lines(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Like ``current_orders``, but with one record per order and product."""
    return _latest_valid_orders(
        clean(bronze, ORDERS, strict), ["order_id", "product_id"]
    )


def _latest_valid_orders(orders: DataFrame, grain: list[str]) -> DataFrame:
    return with_order_amount(
        latest_per_key(orders, grain, "updated_date").filter(is_valid_order())
    )


CURRENT_STATE_BUILDERS: dict[Entity, Callable[..., DataFrame]] = {
    CUSTOMERS: current_customers,
    PRODUCTS: current_products,
    STORES: current_stores,
    ORDERS: current_orders,
}


def write_silver(
    lake: Lake, entity: Entity, bronze: DataFrame, strict: bool = False
) -> DataFrame:
    """Overwrite ``silver.<entity>`` with the current state derived from the bronze rows."""
    return lake.replace(
        f"silver.{entity.name}", CURRENT_STATE_BUILDERS[entity](bronze, strict)
    )


def refresh_silver(
    lake: Lake, strict: bool = False, entities: Sequence[Entity] = ENTITIES
) -> None:
    """Rebuild the silver tables from the stored bronze tables."""
    feeds = Feeds.from_lake(lake)
    run_concurrently(
        lake.spark,
        *[
            partial(write_silver, lake, entity, feeds[entity], strict)
            for entity in entities
        ],
    )


def silver_control_totals(lake: Lake) -> DataFrame:
    """Return control totals for each stored silver table, along with its bronze row count."""

    def compute_totals(entity: Entity) -> DataFrame:
        bronze_count = lake.read(f"bronze.{entity.name}").agg(count("*")).scalar()
        amount_col = CONTROL_AMOUNTS.get(entity)
        totals_df = lake.read(f"silver.{entity.name}").agg(
            count("*").alias("silver_rows"),
            count_if(isnull(entity.id_column)).alias("null_id_rows"),
            (total(amount_col) if amount_col else lit(None)).alias("control_total"),
            (
                F.max("updated_date") if "updated_date" in entity.columns else lit(None)
            ).alias("latest_update"),
        )
        return totals_df.select(
            lit(entity.name).alias("table_name"), bronze_count.alias("bronze_rows"), "*"
        )

    return union_all(compute_totals(entity) for entity in ENTITIES)
