"""Test that merges minimize rewrites, are idempotent, and recover from an interruption at any step."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from tests.support import (
    parse_utc_timestamp,
    patch_to_fail_once,
    feed,
    get_file_mtimes,
    to_local_path,
    rows_of,
)
from tillhouse.entities import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS, STORES
from tillhouse.incremental.batch import MergeBatch
from tillhouse.incremental.bronze import compact_bronze
from tillhouse.incremental.merges import merge_entities, merge_star
from tillhouse.incremental.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES,
    fit_id_blocks,
)
from tillhouse.plans.drills import PlannedStop
from tillhouse.sources.feeds import Feeds


def order(
    order_id: int, order_date: str, updated_date: str = "2026-06-01", **overrides
) -> dict:
    return {
        "order_id": order_id,
        "order_date": order_date,
        "updated_date": updated_date,
    } | overrides


def test_stale_record_does_not_restore_voided_order(spark, lake):
    def merge_order(updated_date: str, quantity: str) -> list[tuple]:
        feed_df = feed(
            spark, ORDERS, {"updated_date": updated_date, "quantity": quantity}
        )
        return rows_of(
            merge_entities(lake, {ORDERS: feed_df})[ORDERS], "change_type", "quantity"
        )

    assert merge_order("2026-01-01", "1") == [("insert", 1)]
    assert merge_order("2026-03-01", "0") == [("delete", 1)]
    assert merge_order("2026-02-01", "2") == []
    assert lake.read("silver.orders").isEmpty()
    assert merge_order("2026-04-01", "4") == [("insert", 4)]


def test_late_arriving_change_is_inserted_between_existing_versions(spark, lake):
    for days in (["2026-01-01", "2026-03-01"], ["2026-02-01"]):
        merge_entities(
            lake,
            {
                CUSTOMERS: feed(
                    spark, CUSTOMERS, *[{"updated_date": day} for day in days]
                )
            },
        )
    assert rows_of(
        lake.read("gold.dim_customer"), "effective_start", "effective_end", "is_current"
    ) == [
        (parse_utc_timestamp("2026-01-01"), parse_utc_timestamp("2026-02-01"), False),
        (parse_utc_timestamp("2026-02-01"), parse_utc_timestamp("2026-03-01"), False),
        (parse_utc_timestamp("2026-03-01"), None, True),
    ]


def test_replaying_batch_rewrites_no_files(spark, lake):
    entity_feeds = {
        entity: feed(spark, entity, {}, {entity.id_column: None}) for entity in ENTITIES
    }
    merge_star(lake, entity_feeds)
    root = to_local_path(lake.root)
    mtimes_before = get_file_mtimes(root / "silver") | get_file_mtimes(root / "gold")
    assert merge_star(lake, entity_feeds).isEmpty()
    assert (
        get_file_mtimes(root / "silver") | get_file_mtimes(root / "gold")
        == mtimes_before
    )


def test_order_date_change_rewrites_only_old_and_new_month_partitions(spark, lake):
    merge_star(
        lake,
        {ORDERS: feed(spark, ORDERS, order(1, "2026-01-05"), order(2, "2026-02-05"))},
    )
    january_dir = to_local_path(
        lake.partition_folder("gold.fact_sales", "month_key", 202601)
    )
    mtimes_before = get_file_mtimes(january_dir)

    updates = [
        order(1, "2026-01-05", "2026-07-01"),
        order(2, "2026-03-05", "2026-07-01"),
    ]
    merge_star(lake, {ORDERS: feed(spark, ORDERS, *updates)})
    assert rows_of(lake.read("gold.fact_sales"), "order_id", "month_key") == [
        (1, 202601),
        (2, 202603),
    ]
    assert mtimes_before and get_file_mtimes(january_dir) == mtimes_before
    assert lake.read("gold.dim_date").count() == 60


def test_late_arriving_dimensions_backfill_keys_on_existing_sales(spark, lake):
    merge_star(lake, {ORDERS: feed(spark, ORDERS, {})})
    for entity in (CUSTOMERS, PRODUCTS, STORES):
        merge_entities(lake, {entity: feed(spark, entity, {})})
    change_log = rows_of(
        merge_star(lake, {}), "change_type", "customer_key", "product_key", "store_key"
    )
    assert [(change_type, keys.count(None)) for change_type, *keys in change_log] == [
        ("update_after", 0),
        ("update_before", 3),
    ]


@pytest.mark.parametrize(("step", "quantity"), [("commit", 1), ("_complete", 2)])
def test_interrupted_batch_is_atomic(spark, lake, step, quantity):
    merge_star(lake, {ORDERS: feed(spark, ORDERS, order(1, "2026-01-05"))})
    updates = {
        ORDERS: feed(spark, ORDERS, order(1, "2026-02-05", "2026-07-01", quantity="2"))
    }
    with patch_to_fail_once(MergeBatch, step), pytest.raises(PlannedStop):
        merge_star(lake, updates)

    def read_quantities() -> list[list[tuple]]:
        return [
            rows_of(lake.read(table), "quantity")
            for table in ("silver.orders", "gold.fact_sales")
        ]

    merge_entities(lake, {})
    assert read_quantities() == [[(quantity,)]] * 2
    merge_star(lake, updates)
    assert read_quantities() == [[(2,)]] * 2


def test_batch_recovery_does_not_overwrite_later_full_refresh(spark, lake):
    merge_entities(lake, {STORES: feed(spark, STORES, {})})
    with patch_to_fail_once(MergeBatch, "_complete"), pytest.raises(PlannedStop):
        merge_entities(lake, {STORES: feed(spark, STORES, {"store_id": 2})})
    lake.replace("gold.dim_store", spark.range(3))
    mtimes_after_refresh = get_file_mtimes(to_local_path(lake.folder("gold.dim_store")))
    merge_entities(lake, {})
    assert (
        get_file_mtimes(to_local_path(lake.folder("gold.dim_store")))
        == mtimes_after_refresh
    )


def test_merge_raises_instead_of_overwriting_fully_refreshed_table(spark, lake):
    lake.replace("gold.dim_store", spark.range(3))
    with pytest.raises(ValueError, match="another kind of load"):
        merge_entities(lake, {STORES: feed(spark, STORES, {})})
    assert lake.read("gold.dim_store").count() == 3


def test_nightly_merge_rewrites_few_orders_and_publishes_staged_files_by_rename(
    spark, lake, data_dir
):
    orders_df = Feeds.open(spark, str(data_dir / "sf0.1")).orders
    is_latest_ingest_date = (
        to_date("ingest_timestamp")
        == orders_df.agg(to_date(F.max("ingest_timestamp"))).first()[0]
    )

    def get_file_sizes(folder: str) -> dict[tuple, int]:
        return {
            file.parts[-2:]: file.stat().st_size
            for file in to_local_path(folder).rglob("*.parquet")
        }

    merge_entities(lake, {ORDERS: orders_df.filter(~is_latest_ingest_date)})
    sizes_before = get_file_sizes(lake.folder("silver.orders"))
    with patch_to_fail_once(MergeBatch, "_complete_pending"), pytest.raises(
        PlannedStop
    ):
        merge_entities(lake, {ORDERS: orders_df.filter(is_latest_ingest_date)})
    staged_sizes = get_file_sizes(lake.editions_folder("silver.orders"))
    merge_entities(lake, {})
    sizes_after = get_file_sizes(lake.folder("silver.orders"))
    assert sizes_after.items() - sizes_before.items() == staged_sizes.items()
    assert 0 < sum(staged_sizes.values()) < 0.4 * sum(sizes_after.values())


@pytest.mark.parametrize("ids", ["id", "id * 1000003 + 7000000000000", "xxhash64(id)"])
def test_id_blocks_are_monotonic_and_bounded_in_count_regardless_of_sparsity(
    spark, ids
):
    df = (
        spark.range(40_000)
        .selectExpr(f"{ids} AS id")
        .union(spark.sql(f"VALUES ({2**63 - 1}), (NULL)"))
    )
    blocks = [
        block for _, block in rows_of(df.selectExpr("id", fit_id_blocks(df, "id")))
    ]
    assert blocks == sorted(blocks)
    assert 19 < len(set(blocks)) < 26


def test_compaction_writes_one_file_and_validates_row_count_before_publishing(
    spark, lake, monkeypatch
):
    bronze_df = feed(
        spark, ORDERS, *[{"order_id": i % 50} for i in range(100)]
    ).repartition(8)
    assert len(compact_bronze(lake, ORDERS, bronze_df).inputFiles()) == 1
    miscounted_df = bronze_df.filter("order_id = 1")
    monkeypatch.setattr(miscounted_df, "count", lambda: 3)
    with pytest.raises(RuntimeError, match="cover 2 rows"):
        compact_bronze(lake, ORDERS, miscounted_df)
    assert lake.read("bronze.orders_compacted").count() == 50
