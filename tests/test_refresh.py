"""Tests for the full refresh, resuming after a failure, and the serving layer."""

import json
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests.support import (
    feed,
    render_source_file,
    get_file_mtimes,
    to_local_path,
    rows_of,
    make_minimal_source,
    write_files,
)
from tillhouse.entities import ORDERS
from tillhouse.plans.drills import PlannedStop, StoppingLake
from tillhouse.plans.queries import gold_smoke_queries
from tillhouse.plans.refresh import refresh_lake
from tillhouse.plans.serving import preview_views, publish_views
from tillhouse.plans.silver import write_silver
from tillhouse.plans.snapshots import SnapshotManager
from tillhouse.plans.star import Star
from tillhouse.sources.scratch import materialize


def test_views_reflect_each_refresh(spark, lake, tmp_path):
    source = write_files(tmp_path / "source", make_minimal_source())
    refresh_lake(lake, source)
    publish_views(lake, "served")
    sales_sql = "SELECT order_id, sales_amount, region FROM served.fact_sales JOIN served.dim_store USING (store_key)"
    assert rows_of(spark.sql(sales_sql)) == [
        (1, Decimal(10), "West"),
        (2, Decimal(30), "West"),
    ]

    voided_order = {"order_id": 1, "quantity": "0", "updated_date": "2026-02-01"}
    write_files(
        tmp_path / "source",
        {"orders/orders_2.csv": render_source_file(ORDERS, voided_order)},
    )
    refresh_lake(lake, source)
    assert rows_of(spark.sql(sales_sql)) == [(2, Decimal(30), "West")]
    assert rows_of(lake.read("silver.orders"), "source_file") == [
        ("orders/orders_1.csv",)
    ]

    publish_views(lake, "served", source_spelling=True)
    sales_sql = "SELECT OrderID, SalesAmount, DayName FROM served.fact_sales JOIN served.dim_date USING (DateKey)"
    assert rows_of(spark.sql(sales_sql)) == [(2, Decimal(30), "Saturday")]


def test_resume_skips_completed_layers(lake, tmp_path):
    source = write_files(tmp_path / "source", make_minimal_source())
    root = to_local_path(lake.root)
    with pytest.raises(PlannedStop):
        refresh_lake(StoppingLake(lake, "silver.orders"), source)
    assert (root / "silver/stores").exists()
    mtimes_before = get_file_mtimes(root / "raw") | get_file_mtimes(root / "bronze")
    # Simulate a partial file left by an interrupted write.
    write_files(root / "silver/orders", {"part-0.parquet": "PAR1"})

    assert refresh_lake(lake, source, resume=True) == {
        "raw": 1,
        "bronze": 1,
        "silver": 2,
        "gold": 2,
    }
    assert (
        get_file_mtimes(root / "raw") | get_file_mtimes(root / "bronze")
        == mtimes_before
    )
    assert lake.read("gold.fact_sales").count() == 2


def test_failed_task_blocks_downstream_tasks(lake, tmp_path):
    source = write_files(
        tmp_path / "source",
        {"orders/orders_1.csv": render_source_file(ORDERS, {"quantity": "two"})},
    )
    with pytest.raises(PySparkException, match="unreadable quantity"):
        refresh_lake(lake, source, strict=True)
    assert not (to_local_path(lake.root) / "gold").exists()


def test_failed_strict_load_preserves_existing_table(spark, lake):
    write_silver(lake, ORDERS, feed(spark, ORDERS, {}))
    with pytest.raises(PySparkException, match="unreadable quantity"):
        write_silver(
            lake,
            ORDERS,
            materialize(feed(spark, ORDERS, {"quantity": "two"})),
            strict=True,
        )
    assert rows_of(lake.read("silver.orders"), "quantity") == [(1,)]


def test_preview_fails_when_views_are_missing(spark):
    with pytest.raises(AnalysisException):
        preview_views(spark, "never_published")


def test_rollback_rewrites_no_data_and_stops_at_first_snapshot(spark, lake, data_dir):
    snapshots = SnapshotManager(lake, lake.name)
    star = Star.open(spark, str(data_dir / "sf0.001"))
    assert [snapshots.publish(star.read), snapshots.publish(star.read)] == [1, 2]
    fact_dir = to_local_path(lake.folder("snapshots.fact_sales"))
    mtimes_before = get_file_mtimes(fact_dir)

    assert snapshots.roll_back() == 1
    assert get_file_mtimes(fact_dir) == mtimes_before
    with pytest.raises(ValueError, match="no earlier snapshot"):
        snapshots.roll_back()
    assert [snapshots.publish(star.read), snapshots.roll_back()] == [3, 1]
