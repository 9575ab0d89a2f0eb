"""Gold layer: the star schema of four dimensions and the sales fact."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, zeroifnull

from tillhouse.functions.money import total
from tillhouse.operators.frames import union_all
from tillhouse.plans.dimensions import (
    customer_dimension,
    date_dimension,
    product_dimension,
    store_dimension,
)
from tillhouse.plans.facts import has_all_dimension_keys, sales_fact
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake, partition_and_sort

STAR_KEYS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_store": "store_key",
    "dim_date": "date_key",
    "fact_sales": "sales_key",
}
# Merge loads partition by month_key instead, and use the column name to detect which load type wrote the fact table.
FACT_PARTITION_COLUMN = "sales_month"


def build_star(
    read_table: Callable[[str], DataFrame],
    write_table: Callable[[str, DataFrame], DataFrame],
) -> None:
    """Build the five star schema tables from bronze customers and silver orders, products and stores.

    ``write_table`` must return the table as written. The fact table is built last and joined to the
    written dimensions, which guarantees referential integrity.
    """
    orders = read_table("silver.orders")
    dim_customer, dim_product, dim_store, _ = run_concurrently(
        orders.sparkSession,
        lambda: write_table(
            "dim_customer", customer_dimension(read_table("bronze.customers"))
        ),
        lambda: write_table(
            "dim_product", product_dimension(read_table("silver.products"))
        ),
        lambda: write_table("dim_store", store_dimension(read_table("silver.stores"))),
        lambda: write_table("dim_date", date_dimension(orders)),
    )
    write_table("fact_sales", sales_fact(orders, dim_customer, dim_product, dim_store))


def refresh_gold(lake: Lake) -> None:
    """Overwrite the five gold tables. The fact table is partitioned by month."""

    def write_table(name: str, df: DataFrame) -> DataFrame:
        if name == "fact_sales":
            return lake.replace(
                "gold.fact_sales",
                partition_and_sort(df, FACT_PARTITION_COLUMN, "int(date_key div 100)"),
                FACT_PARTITION_COLUMN,
            )
        return lake.replace(f"gold.{name}", df)

    build_star(lake.read, write_table)


def gold_control_totals(lake: Lake) -> DataFrame:
    """Return each gold table's row count and key statistics, plus the fact's unresolved rows and sales amount."""

    def compute_totals(name: str, key: str) -> DataFrame:
        key_aggs = [count("*").alias("row_count")]
        table_aggs = [
            lit(name).alias("table_name"),
            zeroifnull(F.sum("row_count")).alias("row_count"),
            count(key).alias("distinct_keys"),
            F.min(key).cast("string").alias("min_key"),
            F.max(key).cast("string").alias("max_key"),
        ]
        if name == "fact_sales":
            key_aggs += [
                count_if(~has_all_dimension_keys()).alias("gaps"),
                F.sum("sales_amount").alias("amount"),
            ]
            table_aggs += [
                zeroifnull(F.sum("gaps")).alias("unresolved_rows"),
                total("amount").alias("sales_amount"),
            ]
        # Aggregate in two steps: a string min alongside a distinct count would make Spark sort the table twice.
        return lake.read(f"gold.{name}").groupBy(key).agg(*key_aggs).agg(*table_aggs)

    return union_all(compute_totals(name, key) for name, key in STAR_KEYS.items())
