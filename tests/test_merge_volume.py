"""Test that merges keep shuffle and write volume low, even when no table is small enough to broadcast."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tests.conftest import NO_BROADCAST_CONF
from tests.support import feed, to_local_path, rows_of, get_shuffle_write_bytes
from tillhouse.entities import CUSTOMERS, ORDERS, PRODUCTS, STORES
from tillhouse.incremental import batch
from tillhouse.incremental.merges import merge_entities, merge_star
from tillhouse.plans.facts import sales_fact
from tillhouse.session import using_settings

SALES_COUNT = 40_000


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with using_settings(spark, NO_BROADCAST_CONF):
        yield


def generate_feed_df(spark, entity, row_count: int, *id_columns: str) -> DataFrame:
    """Generate feed rows that differ only in their ID columns."""
    df = spark.range(row_count).crossJoin(broadcast(feed(spark, entity, {})))
    return df.withColumns(
        dict.fromkeys([entity.id_column, *id_columns], col("id"))
    ).drop("id")


def test_single_sale_update_does_not_shuffle_month_partition(spark, lake):
    merge_star(lake, {ORDERS: generate_feed_df(spark, ORDERS, SALES_COUNT)})
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    merge_star(
        lake,
        {
            ORDERS: feed(
                spark,
                ORDERS,
                {"order_id": 7, "quantity": "5", "updated_date": "2026-07-01"},
            )
        },
    )
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < SALES_COUNT
    assert rows_of(lake.read("gold.fact_sales"), "order_id", "quantity") == [
        (order_id, 5 if order_id == 7 else 1) for order_id in range(SALES_COUNT)
    ]


def test_repeated_merges_compact_small_files(spark, lake, monkeypatch):
    monkeypatch.setattr(batch, "MAX_LOOSE_FILES", 2)
    for store_id in range(5):
        merge_entities(lake, {STORES: feed(spark, STORES, {"store_id": store_id})})
        assert (
            len(list(to_local_path(lake.folder("gold.dim_store")).rglob("*.parquet")))
            <= 3
        )
    assert rows_of(lake.read("gold.dim_store"), "store_id") == [
        (store_id,) for store_id in range(5)
    ]


def test_sales_dimension_lookup_does_not_shuffle_surrogate_keys(spark, lake):
    dimension_feeds = {
        entity: generate_feed_df(spark, entity, SALES_COUNT - 5)
        for entity in (CUSTOMERS, PRODUCTS, STORES)
    }
    merge_entities(
        lake,
        dimension_feeds
        | {
            ORDERS: generate_feed_df(
                spark, ORDERS, SALES_COUNT, "customer_id", "product_id", "store_id"
            )
        },
    )
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    merge_star(lake, {})
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 300 * SALES_COUNT
    input_dfs = map(
        lake.read,
        ["silver.orders", "gold.dim_customer", "gold.dim_product", "gold.dim_store"],
    )
    assert rows_of(lake.read("gold.fact_sales").drop("month_key")) == rows_of(
        sales_fact(*input_dfs)
    )


def test_month_partition_is_smaller_than_its_uncompressed_key_strings(spark, lake):
    merge_star(lake, {ORDERS: generate_feed_df(spark, ORDERS, SALES_COUNT)})
    files = to_local_path(lake.folder("gold.fact_sales")).rglob("*.parquet")
    assert 0 < sum(file.stat().st_size for file in files) < 45 * SALES_COUNT
