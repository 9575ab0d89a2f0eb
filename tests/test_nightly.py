"""Test that incremental file loads produce the same tables as a full refresh."""

import os

import pyarrow.parquet as pq
import pytest

from tests.support import (
    patch_to_fail_once,
    render_source_file,
    to_local_path,
    rows_of,
    get_shuffle_write_bytes,
    make_minimal_source,
    write_files,
)
from tillhouse.entities import CUSTOMERS, ORDERS, PRODUCTS, STORES
from tillhouse.incremental import bronze
from tillhouse.incremental.batch import MergeBatch
from tillhouse.incremental.bronze import update_bronze
from tillhouse.incremental.nightly import update_lake
from tillhouse.plans.drills import LOADED_TABLES, PlannedStop
from tillhouse.plans.raw import land_changed_files
from tillhouse.plans.refresh import refresh_lake
from tillhouse.plans.serving import publish_views

LATER_UPDATE = {"updated_date": "2026-02-01"}


def collect_lake_tables(lake) -> dict[str, list[tuple]]:
    """Collect bronze and silver rows without ingest timestamps or partition columns, and gold rows from the views."""
    publish_views(lake, lake.name)

    def read_table(layer: str, name: str):
        if layer == "gold":
            return lake.spark.table(f"{lake.name}.{name}")
        return lake.read(f"{layer}.{name}").drop(
            "ingest_timestamp", "load_minute", "id_block"
        )

    return {table: rows_of(read_table(*table.split("."))) for table in LOADED_TABLES}


def test_incremental_updates_match_full_refreshes_on_same_lake(lake, tmp_path):
    initial_files = make_minimal_source() | {
        "orders/orders_2.csv": render_source_file(
            ORDERS, LATER_UPDATE | {"quantity": "0"}, {"order_id": 3}
        )
    }
    source_dir = write_files(tmp_path / "source", initial_files)
    refresh_lake(lake, source_dir)
    refreshed_tables = collect_lake_tables(lake)
    ingest_timestamps = rows_of(lake.read("bronze.orders"), "ingest_timestamp")
    with patch_to_fail_once(bronze, "_scan_files"):
        update_lake(lake, source_dir)
    assert collect_lake_tables(lake) == refreshed_tables
    assert rows_of(lake.read("bronze.orders"), "ingest_timestamp") == ingest_timestamps

    modified_files = {
        "orders/orders_2.csv": render_source_file(
            ORDERS, {"order_id": 4, "product_id": 2}
        ),
        "stores/stores.csv": render_source_file(STORES, {"store_id": 2}),
    }
    new_files = {
        "customers/customers_2.csv": render_source_file(
            CUSTOMERS, {"updated_date": "2026-01-05", "state": "South"}
        ),
        "products/products_2.json": render_source_file(
            PRODUCTS, LATER_UPDATE | {"price": 0}, {"product_id": 2}
        ),
    }
    write_files(tmp_path / "source", modified_files | new_files)
    changes = rows_of(update_lake(lake, source_dir), "order_id", "change_type")
    assert changes == [
        (1, "insert"),
        (2, "update_after"),
        (2, "update_before"),
        (3, "delete"),
        (4, "insert"),
    ]
    assert update_lake(lake, source_dir).isEmpty()
    updated_tables = collect_lake_tables(lake)

    refresh_lake(lake, source_dir)
    assert collect_lake_tables(lake) == updated_tables
    update_lake(lake, source_dir)
    assert collect_lake_tables(lake) == updated_tables


def test_bronze_retry_adds_no_duplicates_and_preserves_ingest_timestamps_of_unchanged_files(
    lake,
):
    def make_order_files(*order_ids: int, quantity: str) -> dict[str, str]:
        return {
            f"orders/orders_{n}.csv": render_source_file(
                ORDERS, {"order_id": n, "quantity": quantity}
            )
            for n in order_ids
        }

    raw_dir = to_local_path(lake.raw_folder)
    write_files(raw_dir, make_order_files(1, 2, quantity="1"))
    update_bronze(lake, [ORDERS])
    ingest_timestamps = dict(
        rows_of(lake.read("bronze.orders"), "order_id", "ingest_timestamp")
    )

    write_files(
        raw_dir,
        make_order_files(1, quantity="1") | make_order_files(2, 3, 4, quantity="5"),
    )
    with patch_to_fail_once(MergeBatch, "_complete"), pytest.raises(PlannedStop):
        update_bronze(lake, [ORDERS])
    update_bronze(lake, [ORDERS])

    rows = rows_of(
        lake.read("bronze.orders"), "order_id", "quantity", "ingest_timestamp"
    )
    actual = [
        (order_id, quantity, timestamp == ingest_timestamps.get(order_id))
        for order_id, quantity, timestamp in rows
    ]
    assert actual == [(1, "1", True), (2, "5", False), (3, "5", False), (4, "5", False)]


def test_successive_nightly_loads_match_full_refresh(lake, data_dir, tmp_path):
    def write_source_files(files: list[dict]) -> str:
        """Write files to the source folder, skipping deletions because the lake retains deleted source files."""
        contents_by_path = {
            file["file_path"]: file["file_bytes"]
            for file in files
            if file["file_bytes"] is not None
        }
        return write_files(tmp_path / "source", contents_by_path)

    source_dir = write_source_files(
        pq.read_table(data_dir / "sf0.001/source_files.parquet").to_pylist()
    )
    changes = (
        pq.read_table(data_dir / "sf0.001/source_changes.parquet")
        .sort_by("change_id")
        .to_pylist()
    )
    update_lake(lake, source_dir, rebuild=True)
    for nights in ((1, 2), (3,), (4,)):
        write_source_files([change for change in changes if change["night"] in nights])
        assert update_lake(lake, source_dir).isEmpty() == (nights == (3,))
    updated_tables = collect_lake_tables(lake)
    refresh_lake(lake, source_dir)
    assert [
        table
        for table, rows in collect_lake_tables(lake).items()
        if rows != updated_tables[table]
    ] == []


def test_landing_rereads_source_files_but_not_tracked_raw_files(lake, tmp_path):
    def overwrite_preserving_mtime(file):
        original_stat = file.stat()
        file.write_text("new")
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    source_dir = write_files(tmp_path / "source", {"a": "old", "b": "old"})
    land_changed_files(lake, source_dir)
    overwrite_preserving_mtime(tmp_path / "source/a")
    overwrite_preserving_mtime(to_local_path(lake.raw_folder) / "b")
    assert rows_of(land_changed_files(lake, source_dir), "file_path", "action") == [
        ("a", "changed"),
        ("b", "unchanged"),
    ]


def test_many_small_files_load_in_few_tasks_without_shuffling_rows(spark, lake):
    parallelism = spark.sparkContext.defaultParallelism
    record_batches = [
        [{"order_id": 200 * file_index + row_index} for row_index in range(200)]
        for file_index in range(100 * parallelism)
    ]
    files = {
        f"orders/orders_{file_index}.csv": render_source_file(ORDERS, *records)
        for file_index, records in enumerate(record_batches)
    }
    write_files(to_local_path(lake.raw_folder), files)
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    update_bronze(lake, [ORDERS])
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 500 * len(files)
    assert len(lake.read("bronze.orders").inputFiles()) <= 2 * parallelism
    assert rows_of(lake.read("bronze.orders"), "order_id") == [
        (order_id,) for order_id in range(200 * len(files))
    ]
