"""Referential integrity checks on the sales fact table, and inferred members for late-arriving dimensions."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit

from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.money import total
from tillhouse.operators.frames import frame_from_names, null_safe_join, union_all
from tillhouse.operators.skew import salted_join
from tillhouse.plans.facts import DIMENSION_KEYS, has_all_dimension_keys
from tillhouse.plans.gold import STAR_KEYS
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize

MEMBER_DIMENSIONS = ("customer", "product", "store")


def explain_unresolved_keys(
    fact_sales: DataFrame,
    silver_orders: DataFrame,
    dim_customer: DataFrame,
    bronze_products: DataFrame,
) -> DataFrame:
    """Return each null dimension key in the fact table with its cause.

    ``reason`` is the first that applies of 'null_id', 'unknown_id', 'no_valid_price', 'no_order_date',
    'no_dated_version' and 'before_first_version'.
    """
    unresolved = fact_sales.filter(~has_all_dimension_keys()).select(
        "order_id", "sales_amount", *DIMENSION_KEYS
    )
    business_ids = silver_orders.select(
        "order_id", "order_date", *[f"{name}_id" for name in MEMBER_DIMENSIONS]
    )
    stack_args = ", ".join(
        f"'{name}', {name}_id, {name}_key IS NULL" for name in MEMBER_DIMENSIONS
    )
    references = null_safe_join(business_ids, unresolved, ["order_id"]).selectExpr(
        "order_id",
        "order_date",
        "sales_amount",
        f"stack(4, {stack_args}, 'date', bigint(NULL), date_key IS NULL) AS (dimension, business_id, is_missing)",
    )
    # Every ingested store is in the store dimension, so an unresolved store id is always unknown.
    customers = dim_customer.selectExpr(
        "'customer' AS dimension", "customer_id AS business_id", "effective_start"
    )
    products = bronze_products.selectExpr(
        "'product' AS dimension", "product_id AS business_id"
    )
    known_ids = (
        union_all([customers, products])
        .groupBy("dimension", "business_id")
        .agg(count("effective_start").alias("dated_versions"))
    )
    reason = """
        CASE WHEN dimension = 'date' THEN 'no_order_date'
             WHEN business_id IS NULL THEN 'null_id'
             WHEN dated_versions IS NULL THEN 'unknown_id'
             WHEN dimension = 'product' THEN 'no_valid_price'
             WHEN order_date IS NULL THEN 'no_order_date'
             WHEN dated_versions = 0 THEN 'no_dated_version'
             ELSE 'before_first_version' END AS reason
    """
    missing_keys = salted_join(
        materialize(references.filter("is_missing")),
        known_ids,
        ["dimension", "business_id"],
    )
    return missing_keys.selectExpr(
        "order_id", "dimension", "business_id", reason, "sales_amount"
    )


def audit_star(fact_sales: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Count, per dimension, the facts with a null, matched or dangling foreign key, and the unreferenced members.

    Facts and members are counted per key in a single aggregation, which avoids a skewed join on hot keys.
    """
    stack_args = ", ".join(
        f"'{name}', string({STAR_KEYS[name]})" for name in dimensions
    )
    fact_keys = fact_sales.selectExpr(
        f"stack({len(dimensions)}, {stack_args}) AS (dimension, key)",
        "1 AS fact",
        "sales_amount",
    )
    member_keys = [
        df.selectExpr(
            f"'{name}' AS dimension", f"string({STAR_KEYS[name]}) AS key", "1 AS member"
        )
        for name, df in dimensions.items()
    ]
    key_counts = (
        union_all(
            [
                fact_keys,
                *member_keys,
                frame_from_names(fact_sales.sparkSession, "dimension", dimensions),
            ]
        )
        .groupBy("dimension", "key")
        .agg(
            count("fact").alias("facts"),
            count("member").alias("members"),
            F.sum("sales_amount").alias("amount"),
        )
        .withColumn("dangling", expr("key IS NOT NULL AND members = 0"))
    )
    return key_counts.groupBy("dimension").agg(
        F.sum("members").alias("dimension_rows"),
        expr("sum(if(key IS NULL, facts, 0)) AS null_key_facts"),
        expr("sum(if(key IS NOT NULL AND members > 0, facts, 0)) AS matched_facts"),
        expr("sum(if(dangling, facts, 0)) AS dangling_facts"),
        count_if("dangling").alias("dangling_keys"),
        total(expr("if(dangling, amount, NULL)")).alias("dangling_amount"),
        expr("sum(if(key IS NULL OR facts = 0, members, 0)) AS unused_members"),
        (~bool_or("dangling")).alias("passed"),
    )


def add_inferred_members(lake: Lake, silver_orders: DataFrame) -> DataFrame:
    """Append an inferred member for each id that orders reference but the gold dimension lacks.

    Inferred members have ``is_inferred`` true and no attributes; existing members are not rewritten. A product
    or store keeps the same surrogate key when its data arrives. Returns the inferred members that were
    added, with the sales that reference them.
    """

    def append_members(dimension: str) -> DataFrame:
        table = f"gold.dim_{dimension}"
        id_column = f"{dimension}_id"
        referenced_ids = (
            silver_orders.dropna(subset=id_column)
            .groupBy(id_column)
            .agg(
                F.min("order_date").alias("first_order_date"),
                count("*").alias("orders"),
                total("order_amount").alias("sales_amount"),
            )
        )
        missing_ids = materialize(
            referenced_ids.join(lake.read(table), id_column, "left_anti")
        )
        key = surrogate_key(id_column)
        flags = (
            ["is_inferred", "is_current"]
            if dimension == "customer"
            else ["is_inferred"]
        )
        flag_columns = [lit(True).alias(flag) for flag in flags]
        lake.append(
            table,
            missing_ids.select(key.alias(f"{dimension}_key"), id_column, *flag_columns),
        )
        return missing_ids.select(
            lit(dimension).alias("dimension"),
            col(id_column).alias("business_id"),
            key.alias("member_key"),
            "first_order_date",
            "orders",
            "sales_amount",
        )

    return union_all(
        run_concurrently(
            lake.spark, *[partial(append_members, name) for name in MEMBER_DIMENSIONS]
        )
    )
