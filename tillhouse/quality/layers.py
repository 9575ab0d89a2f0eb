"""Reconciliation of order rows across bronze, silver and the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, struct, when

from tillhouse.entities import LINEAGE_COLUMNS, ORDERS, Entity
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.operators.cleaning import standardize
from tillhouse.operators.dedup import with_latest_record, latest_per_key
from tillhouse.operators.frames import null_safe_join, union_all
from tillhouse.plans.facts import has_all_dimension_keys
from tillhouse.plans.silver import (
    CURRENT_STATE_BUILDERS,
    TEXT_RULES,
    TYPE_RULES,
    clean,
    is_valid_order,
    rules_for,
    with_order_amount,
)
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize


class LayerReconciliationError(RuntimeError):
    """Raised when order counts or amounts do not reconcile across bronze, silver and the fact table."""


def write_order_rejects(lake: Lake, bronze_orders: DataFrame) -> DataFrame:
    """Write ``quarantine.order_rejects``: every row that is not in silver, with its ``raw`` values.

    ``reason`` is 'invalid_quantity' or 'invalid_price' for a latest state that voids its order. Any
    other row is 'superseded' by a later state, a 'duplicate' of the latest one, or has 'lost_tie'.
    """
    with_raw = bronze_orders.select(
        *ORDERS.columns, *LINEAGE_COLUMNS, struct(*ORDERS.columns).alias("raw")
    )
    cleaned = standardize(with_raw, rules_for(ORDERS, TEXT_RULES | TYPE_RULES))
    invalid_reason = when(col("quantity") > 0, "invalid_price").otherwise(
        "invalid_quantity"
    )
    reason = (
        when(col("is_latest"), invalid_reason)
        .when(expr("NOT (updated_date <=> latest.updated_date)"), "superseded")
        .when(struct(*ORDERS.columns) == col("latest"), "duplicate")
        .otherwise("lost_tie")
    )
    rejects = (
        with_latest_record(cleaned, ["order_id"], "updated_date", ORDERS.columns)
        .filter(~(col("is_latest") & is_valid_order()))
        .select(
            "order_id",
            "product_id",
            "updated_date",
            *LINEAGE_COLUMNS,
            reason.alias("reason"),
            "raw",
        )
    )
    return lake.replace("quarantine.order_rejects", rejects)


def reconcile_layers(
    bronze_orders: DataFrame, silver_orders: DataFrame, fact_sales: DataFrame
) -> DataFrame:
    """Reconcile row counts and amounts per order month, computed independently from each layer's table.

    An order's bronze rows count toward the month of its latest record. Raises ``LayerReconciliationError`` unless
    every bronze row is superseded, invalid or in silver, and the fact table matches silver.
    """
    fact_month = expr(
        "make_date(int(date_key div 10000), int(date_key div 100 % 100), 1)"
    )
    silver_month = month_start("order_date")
    all_layers = union_all(
        [
            _bronze_orders_by_outcome(bronze_orders),
            silver_orders.select(
                silver_month.alias("order_month"),
                lit(1).alias("in_silver"),
                "order_amount",
            ),
            fact_sales.select(
                fact_month.alias("order_month"),
                has_all_dimension_keys().alias("linked"),
                "sales_amount",
            ),
        ]
    )
    monthly = materialize(
        all_layers.groupBy("order_month").agg(
            expr("coalesce(sum(delivered_rows), 0) AS bronze_rows"),
            expr("coalesce(sum(delivered_rows - 1), 0) AS superseded_rows"),
            count_if("voided").alias("invalid_orders"),
            count("in_silver").alias("silver_rows"),
            total("order_amount").alias("silver_amount"),
            count("linked").alias("fact_rows"),
            total("sales_amount").alias("fact_amount"),
            total(when(col("linked"), col("sales_amount"))).alias("resolved_amount"),
        )
    )
    mismatch = monthly.filter(
        "bronze_rows != superseded_rows + invalid_orders + silver_rows"
        " OR fact_rows != silver_rows OR fact_amount != silver_amount"
    ).first()
    if mismatch:
        raise LayerReconciliationError(
            f"the layers do not balance, for example: {mismatch.asDict()}"
        )
    return monthly


def trace_files(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Count each source file's rows, and how many of them determine an id's current state in silver.

    ``current_rows`` are in silver. ``voiding_rows`` are the latest records of invalid orders: removing them could
    restore an older valid record. A file stops affecting silver only when it has neither. ``current_amount`` sums the
    current order amounts, and is null for other entities.
    """
    records = bronze.drop("ingest_timestamp")
    if entity is ORDERS:
        latest_orders = with_order_amount(
            latest_per_key(clean(records, ORDERS), ["order_id"], "updated_date")
        )
        latest_records = latest_orders.withColumn("is_current", is_valid_order())
        amount = total(when(col("is_current"), col("order_amount")))
    else:
        latest_records = CURRENT_STATE_BUILDERS[entity](records).withColumn(
            "is_current", lit(True)
        )
        amount = lit(None).cast(TOTAL_TYPE)
    return (
        union_all([bronze.select("source_file"), latest_records])
        .groupBy("source_file")
        .agg(
            count_if(isnull("is_current")).alias("delivered_rows"),
            count_if("is_current").alias("current_rows"),
            count_if(~col("is_current")).alias("voiding_rows"),
            amount.alias("current_amount"),
        )
    )


def measure_grain_shortfall(
    silver_orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Compute the monthly sales that the fact table omits by keeping only one product per order."""
    month = month_start("order_date").alias("order_month")
    both_grains = union_all(
        [
            silver_orders.select(month, "order_amount"),
            order_lines.select(month, expr("order_amount AS line_amount")),
        ]
    )
    monthly = both_grains.groupBy("order_month").agg(
        count("order_amount").alias("orders"),
        count("line_amount").alias("lines"),
        total("order_amount").alias("order_grain_amount"),
        total("line_amount").alias("line_grain_amount"),
    )
    return monthly.withColumn(
        "shortfall",
        (col("line_grain_amount") - col("order_grain_amount")).cast(TOTAL_TYPE),
    )


def _bronze_orders_by_outcome(bronze_orders: DataFrame) -> DataFrame:
    latest_orders = latest_per_key(
        clean(bronze_orders, ORDERS).select(*ORDERS.columns),
        ["order_id"],
        "updated_date",
    )
    row_counts = bronze_orders.groupBy("order_id").agg(
        count("*").alias("delivered_rows")
    )
    return null_safe_join(latest_orders, row_counts, ["order_id"]).select(
        month_start("order_date").alias("order_month"),
        "delivered_rows",
        (~is_valid_order()).alias("voided"),
    )
