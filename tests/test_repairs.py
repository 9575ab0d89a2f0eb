"""Tests for quarantine replay and dormant customer erasure. All files and personal data are synthetic."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    patch_to_fail_once,
    render_source_file,
    get_file_mtimes,
    to_local_path,
    rows_of,
    make_minimal_source,
    write_files,
)
from tillhouse.entities import CUSTOMERS
from tillhouse.incremental import erasure
from tillhouse.incremental.nightly import update_lake
from tillhouse.plans.drills import PlannedStop, StoppingLake
from tillhouse.plans.refresh import refresh_lake
from tillhouse.plans.replay import replay_quarantine
from tillhouse.plans.snapshots import SnapshotManager
from tillhouse.sources.storage import TempFolder

CUTOFF = datetime(2025, 9, 1, tzinfo=UTC)


def get_table_file_mtimes(lake) -> dict:
    return {
        path: mtime
        for path, mtime in get_file_mtimes(to_local_path(lake.root)).items()
        if "_control" not in path.parts
    }


def test_replay_maps_columns_by_name_and_is_restartable_and_idempotent(lake, tmp_path):
    header = "Quantity, orderid ,Note,UnitPrice,UpdatedDate"
    lines = [
        header,
        '5,7,"a, b",2.00,',
        "0,1,,2.00,2026-02-01",
        "9,2,,2.00,2020-01-01",
        "short",
        "",
    ]
    drifted_files = {
        "orders/orders_2.csv": "\r\n".join(lines),
        "orders/orders_3.csv": "OrderID,Quantity,quantity\n8,1,1",
        "orders/orders_4.csv": "Quantity\n1",
    }
    refresh_lake(
        lake, write_files(tmp_path / "source", make_minimal_source() | drifted_files)
    )
    raw_mtimes = get_file_mtimes(to_local_path(lake.raw_folder))
    with pytest.raises(PlannedStop):
        replay_quarantine(StoppingLake(lake, "silver.orders"))
    replay_quarantine(lake)

    recovered_df = lake.read("bronze.orders").filter(
        "source_file = 'orders/orders_2.csv'"
    )
    assert rows_of(
        recovered_df.selectExpr("order_id", "store_id", "extra_values.note")
    ) == [
        (1, None, None),
        (2, None, None),
        (7, None, "a, b"),
    ]
    assert rows_of(lake.read("gold.fact_sales"), "order_id", "quantity") == [
        (2, 3),
        (7, 5),
    ]
    assert rows_of(
        lake.read("quarantine.orders"), "file_path", "reason", "raw_line"
    ) == [
        ("orders/orders_2.csv", "too_few_fields", "short"),
        ("orders/orders_3.csv", "bad_header", None),
        ("orders/orders_4.csv", "bad_header", None),
    ]
    table_mtimes = get_table_file_mtimes(lake)
    replay_quarantine(lake)
    assert get_table_file_mtimes(lake) == table_mtimes
    assert get_file_mtimes(to_local_path(lake.raw_folder)) == raw_mtimes


@pytest.mark.parametrize("load", [refresh_lake, update_lake])
def test_erasure_covers_all_copies_and_is_restartable_and_idempotent(
    lake, tmp_path, load
):
    dormant_record = {
        "customer_id": 2,
        "customer_name": "Forgotten A",
        "email": "forgotten@mail.example",
        "state": "West",
    }
    tied_record = dormant_record | {"customer_name": "Forgotten B", "state": "East"}
    batches = [
        make_minimal_source()
        | {
            "customers/customers_2.csv": render_source_file(
                CUSTOMERS, dormant_record | {"updated_date": "2024-01-01"}
            )
        },
        {
            "customers/customers_3.csv": render_source_file(
                CUSTOMERS, dormant_record, tied_record
            )
        },
    ]
    for files in batches:
        load(lake, write_files(tmp_path / "source", files))
    with pytest.raises(PlannedStop):
        SnapshotManager(StoppingLake(lake, "snapshots.fact_sales"), lake.name).publish()
    SnapshotManager(lake, lake.name).publish()
    assert list(
        to_local_path(lake.editions_folder("snapshots.dim_customer")).glob("retired-*")
    )
    keys_before = rows_of(
        lake.read("gold.dim_customer"),
        "customer_key",
        "effective_start",
        "effective_end",
    )

    with patch_to_fail_once(TempFolder, "discard"), pytest.raises(PlannedStop):
        erasure.erase_dormant_customers(lake, CUTOFF)
    assert rows_of(
        erasure.erase_dormant_customers(lake, CUTOFF), "customer_id", "erased"
    ) == [(1, False), (2, True)]

    assert rows_of(lake.read("silver.customers"), "customer_name", "state") == [
        (None, "East"),
        ("Ann", "North"),
    ]
    assert (
        rows_of(
            lake.read("gold.dim_customer"),
            "customer_key",
            "effective_start",
            "effective_end",
        )
        == keys_before
    )
    assert lake.read("bronze.customers").count() == 4
    files = to_local_path(lake.root).rglob("*.parquet")
    assert [
        file
        for file in files
        if "orgotten" in str(pq.ParquetFile(file).read().to_pylist())
    ] == []
    table_mtimes = get_table_file_mtimes(lake)
    erasure.erase_dormant_customers(lake, CUTOFF)
    assert get_table_file_mtimes(lake) == table_mtimes
