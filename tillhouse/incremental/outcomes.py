"""Merge outcome reports, derived from the merged table and its change log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, isnull, struct, when

from tillhouse.entities import ORDERS, PRODUCTS
from tillhouse.functions.money import total
from tillhouse.incremental.tables import FACT_SALES
from tillhouse.operators.changes import (
    is_new_image,
    get_post_images,
    get_pre_images,
    revert_changes,
)
from tillhouse.operators.frames import null_safe_join, union_all
from tillhouse.operators.skew import KeySample, salted_join
from tillhouse.plans.dimensions import CUSTOMER_ATTRIBUTES
from tillhouse.sources.scratch import materialize


def classify_order_changes(
    silver_orders: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Label every pre- or post-merge order with its ``action``: 'insert', 'update', 'delete' or 'unchanged'.

    Deleted orders show their last values. Lineage-only changes do not count as updates.
    """
    action = (
        when(isnull("previous"), "insert")
        .when(_any_column_changed(ORDERS.columns), "update")
        .otherwise("unchanged")
    )
    remaining = _with_previous_values(silver_orders, change_log, "order_id").withColumn(
        "action", action
    )
    deleted = change_log.filter("change_type = 'delete'").withColumnRenamed(
        "change_type", "action"
    )
    return union_all([remaining, deleted]).select(
        *ORDERS.columns, "order_amount", "action"
    )


def classify_product_changes(
    dim_product: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Label every product with its ``action`` ('insert', 'update' or 'unchanged') and its ``previous_price``."""
    action = (
        when(isnull("previous"), "insert")
        .when(_any_column_changed(PRODUCTS.columns), "update")
        .otherwise("unchanged")
    )
    outcome_columns = {"action": action, "previous_price": col("previous.price")}
    return (
        _with_previous_values(dim_product, change_log, "product_id")
        .withColumns(outcome_columns)
        .drop("previous")
    )


def classify_customer_version_changes(
    dim_customer: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Label every customer version with its ``action``.

    The action is the first match among 'insert', 'corrected' (different attributes won a tie-break), 'closed' (no
    longer current), 'shortened' (end-dated by a late-arriving version) and 'unchanged'.
    """
    action = (
        when(isnull("previous"), "insert")
        .when(_any_column_changed(CUSTOMER_ATTRIBUTES), "corrected")
        .when(_any_column_changed(["is_current"]), "closed")
        .when(_any_column_changed(["effective_end"]), "shortened")
        .otherwise("unchanged")
    )
    return (
        _with_previous_values(dim_customer, change_log, "customer_key")
        .withColumn("action", action)
        .drop("previous")
    )


def summarize_month_rewrites(fact_sales: DataFrame, change_log: DataFrame) -> DataFrame:
    """Report whether each month partition was ``rewritten``, with its row count and amount before and after."""
    is_table_row = isnull("change_type")
    sign_before = when(is_new_image(), -1).otherwise(1)
    by_month = union_all([fact_sales, change_log]).groupBy(
        expr(FACT_SALES.partition_sql).alias("month_key")
    )
    return by_month.agg(
        bool_or(~is_table_row).alias("rewritten"),
        F.sum(sign_before).alias("rows_before"),
        count_if(is_table_row).alias("rows_after"),
        total(sign_before * col("sales_amount")).alias("amount_before"),
        total(when(is_table_row, col("sales_amount"))).alias("amount_after"),
    )


def find_rekeyed_sales(
    silver_orders: DataFrame,
    fact_log: DataFrame,
    dim_customer: DataFrame,
    customer_log: DataFrame,
) -> DataFrame:
    """Return sales rekeyed by late-arriving customer changes, with the old and new customer key and ``state``.

    ``reason`` is 'resolved' if the sale previously had no customer version, otherwise 'moved'.
    """
    old_keys = get_pre_images(fact_log).selectExpr(
        "order_id", "customer_key AS old_customer_key"
    )
    new_keys = get_post_images(fact_log).selectExpr(
        "order_id", "sales_amount", "customer_key AS new_customer_key"
    )
    key_changes = null_safe_join(old_keys, new_keys, ["order_id"]).filter(
        "NOT (old_customer_key <=> new_customer_key)"
    )
    orders = silver_orders.select("order_id", "customer_id", "order_date")
    sales = materialize(null_safe_join(orders, key_changes, ["order_id"]))

    sample = KeySample(sales)
    dimensions = {
        "old": revert_changes(
            _select_logged_columns(dim_customer, customer_log),
            customer_log,
            ["customer_key"],
        )
    }
    dimensions["new"] = dim_customer
    for prefix, dimension in dimensions.items():
        states = dimension.selectExpr(
            f"customer_key AS {prefix}_customer_key", f"state AS {prefix}_state"
        )
        sales = salted_join(sales, states, [f"{prefix}_customer_key"], sample=sample)
    return sales.select(
        *orders.columns,
        "sales_amount",
        "old_customer_key",
        "new_customer_key",
        "old_state",
        "new_state",
        when(isnull("old_customer_key"), "resolved").otherwise("moved").alias("reason"),
    )


def _select_logged_columns(df: DataFrame, change_log: DataFrame) -> DataFrame:
    """Select the columns recorded in the change log, which excludes the partition column."""
    return df.select(*change_log.drop("change_type").columns)


def _with_previous_values(df: DataFrame, change_log: DataFrame, key: str) -> DataFrame:
    """Add a ``previous`` struct with each row's pre-merge values, or null for inserted rows."""
    current_rows = _select_logged_columns(df, change_log)
    row_image = struct(*current_rows.columns)
    changes = change_log.filter("change_type IN ('insert', 'update_before')").select(
        key, "change_type", row_image.alias("logged")
    )
    previous = when(isnull("change_type"), row_image).when(
        col("change_type") == "update_before", col("logged")
    )
    return null_safe_join(current_rows, changes, [key], "left").select(
        *current_rows.columns, previous.alias("previous")
    )


def _any_column_changed(columns: Sequence[str]) -> Column:
    return expr(
        " OR ".join(f"NOT ({column} <=> previous.{column})" for column in columns)
    )
