"""Streaming tests. A failure injected between writing and committing a micro-batch forces it to be reprocessed."""

from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    parse_utc_timestamp,
    patch_to_fail_once,
    feed,
    render_source_file,
    create_df,
    to_local_path,
    rows_of,
    write_files,
)
from tillhouse.entities import ORDERS
from tillhouse.sources.storage import TempFolder
from tillhouse.streaming import bronze
from tillhouse.streaming.alerts import stream_shipping_alerts
from tillhouse.streaming.bronze import stream_bronze
from tillhouse.streaming.tables import stream_fact
from tillhouse.streaming.totals import stream_region_sales, stream_status_counts


def run_twice(start_query) -> None:
    with patch_to_fail_once(TempFolder, "discard"), pytest.raises(
        StreamingQueryException, match="PlannedStop"
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.fixture
def deliver(spark, lake, tmp_path):
    input_dir = str(tmp_path / "inbox")

    def process_batch(start_query, *rows: dict) -> None:
        feed(spark, ORDERS, *rows).write.parquet(input_dir, mode="append")
        run_twice(lambda: start_query(lake, input_dir))

    return process_batch


def test_each_file_is_ingested_or_quarantined_exactly_once(lake):
    # The malformed files are synthetic.
    batches = [
        {
            "orders/orders_1.csv": render_source_file(ORDERS, {}, {}) + "\nshort",
            "orders/orders_empty.csv": "",
        },
        {
            "orders/orders_2.csv": render_source_file(ORDERS, {"order_id": 2}),
            "orders/orders_bare.csv": "1,2",
        },
    ]
    for files in batches:
        write_files(to_local_path(lake.raw_folder), files)
        run_twice(lambda: stream_bronze(lake, ORDERS))
    assert rows_of(lake.read("bronze.orders"), "order_id") == [(1,), (1,), (2,)]
    assert rows_of(lake.read("quarantine.orders"), "file_path", "reason") == [
        ("orders/orders_1.csv", "too_few_fields"),
        ("orders/orders_bare.csv", "bad_header"),
        ("orders/orders_empty.csv", "bad_header"),
    ]


def test_stream_checks_for_empty_files_only_at_startup(lake, tmp_path):
    with patch.object(
        bronze, "list_entity_files", wraps=bronze.list_entity_files
    ) as list_files_spy:
        query = stream_bronze(lake, ORDERS, every="1 second")
        try:
            for order_id in (1, 2):
                (staged_file := tmp_path / "delivery").write_text(
                    render_source_file(ORDERS, {"order_id": order_id})
                )
                staged_file.rename(
                    to_local_path(lake.raw_folder) / f"orders/orders_{order_id}.csv"
                )
                query.processAllAvailable()
        finally:
            query.stop()
    assert rows_of(lake.read("bronze.orders"), "order_id", "batch_id") == [
        (1, 0),
        (2, 1),
    ]
    assert list_files_spy.call_count == 1


def test_product_change_replaces_fact_row(lake, deliver):
    deliver(stream_fact, {"product_id": 1})
    initial_keys = rows_of(lake.read("gold.fact_sales"), "sales_key")
    deliver(
        stream_fact,
        {"product_id": 2, "order_date": "2026-01-08", "updated_date": "2026-02-01"},
    )
    updated_keys = rows_of(lake.read("gold.fact_sales"), "sales_key")
    assert len(updated_keys) == 1 and updated_keys != initial_keys
    assert rows_of(lake.read("gold.dim_date"), "date_key") == [
        (20260108,),
        (20260109,),
        (20260110,),
    ]


def test_region_change_retracts_order_from_previous_total(spark, lake, deliver):
    def start_query(lake, input_dir):
        return stream_region_sales(
            lake,
            input_dir,
            create_df(spark, [(1, "West")], "store_id bigint, region string"),
        )

    deliver(start_query, {"order_id": 1}, {"order_id": 2, "store_id": 9})
    deliver(
        start_query,
        {"order_id": 2, "order_status": "Cancelled", "updated_date": "2026-02-01"},
    )
    totals_df = lake.read("gold.daily_region_sales").drop("year_key")
    assert rows_of(totals_df) == [
        (date(2026, 1, 10), "West", 2, Decimal(20), Decimal(10))
    ]


def test_duplicate_and_late_events_are_counted_once(lake, deliver):
    deliver(stream_status_counts, {}, {"product_id": 2}, {"updated_date": "2026-09-01"})
    deliver(stream_status_counts, {"order_status": "PENDING "}, {"order_id": 2})
    counts = rows_of(lake.read("gold.hourly_status_counts"), "window_start", "events")
    assert counts == [
        (parse_utc_timestamp("2026-01-10 12:00:00"), 2),
        (parse_utc_timestamp("2026-09-01"), 1),
    ]


def test_events_without_id_or_timestamp_are_excluded_from_state(spark, lake, tmp_path):
    input_dir = str(tmp_path / "inbox")
    feed(
        spark,
        ORDERS,
        {},
        {"order_id": None},
        {"updated_date": None},
        {"updated_date": "soon"},
    ).write.parquet(input_dir)
    query = stream_status_counts(lake, input_dir)
    query.awaitTermination()
    assert [
        operator.numRowsUpdated for operator in query.recentProgress[0].stateOperators
    ] == [1, 1]
    assert rows_of(lake.read("gold.hourly_status_counts"), "events") == [(1,)]


def test_alerts_fire_on_event_time_and_are_retracted_by_late_events(lake, deliver):
    def get_alerts_after_batch(*rows: dict) -> dict[int, str]:
        deliver(stream_shipping_alerts, *rows)
        return dict(rows_of(lake.read("gold.unshipped_orders"), "order_id", "alert"))

    assert get_alerts_after_batch({"order_id": 1}, {"order_id": 2}) == {}
    unrelated_order = {
        "order_id": 3,
        "order_date": "2026-01-20",
        "updated_date": "2026-01-20",
    }
    assert get_alerts_after_batch(unrelated_order) == {1: "still_open", 2: "still_open"}
    shipped_on_time = {
        "order_id": 1,
        "order_status": "Shipped",
        "updated_date": "2026-01-17 12:00:00",
    }
    shipped_late = {
        "order_id": 2,
        "order_status": "Shipped",
        "updated_date": "2026-01-17 12:00:01",
    }
    assert get_alerts_after_batch(shipped_on_time, shipped_late) == {2: "resolved_late"}
