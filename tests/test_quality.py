"""Test the persisted outputs and failure conditions of the data quality checks."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import broadcast, col, lit, now

from tests.support import feed, create_df, get_max_partition_fraction, rows_of
from tillhouse.entities import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.operators import skew
from tillhouse.plans.dimensions import customer_dimension, product_history
from tillhouse.plans.star import Star
from tillhouse.quality.feeds import (
    check_volumes,
    find_version_conflicts,
    gate_deliveries,
)
from tillhouse.quality.histories import audit_history
from tillhouse.quality.layers import (
    LayerReconciliationError,
    reconcile_layers,
    trace_files,
    write_order_rejects,
)
from tillhouse.quality.links import MEMBER_DIMENSIONS, add_inferred_members
from tillhouse.quality.queries import delivery_volume_check, dimension_history_audit
from tillhouse.sources.feeds import Feeds


@pytest.fixture
def star(spark) -> Star:
    return Star(spark, Feeds(lambda entity: feed(spark, entity, {})))


def test_quality_gate_casts_valid_files_and_quarantines_invalid_files_unchanged(
    spark, lake
):
    values = [("good", " 2 "), ("good", None), ("bad", " 3 "), ("bad", "two")]
    gate_deliveries(
        lake,
        feed(spark, ORDERS, *[{"source_file": f, "quantity": q} for f, q in values]),
        ORDERS,
    )
    assert rows_of(lake.read("gate.passed_orders"), "quantity") == [(None,), (2,)]
    assert rows_of(lake.read("quarantine.held_orders"), "quantity") == [
        (" 3 ",),
        ("two",),
    ]


@pytest.mark.usefixtures("either_way")
def test_rejects_are_stored_with_their_raw_values(spark, lake):
    stale_record = {"updated_date": "2026-01-01", "quantity": "x"}
    tied_record = {"quantity": " 2"}
    write_order_rejects(
        lake,
        feed(
            spark,
            ORDERS,
            stale_record,
            tied_record,
            *[{}] * 40,
            {"order_id": 2, "quantity": "-0"},
        ),
    )
    reason_counts_df = (
        lake.read("quarantine.order_rejects").groupBy("reason", "raw.quantity").count()
    )
    expected = [
        ("duplicate", "1", 39),
        ("invalid_quantity", "-0", 1),
        ("lost_tie", " 2", 1),
        ("superseded", "x", 1),
    ]
    assert rows_of(reason_counts_df) == expected


def test_reconciliation_raises_on_row_count_or_amount_mismatch(star):
    bronze_df, silver_df, fact_df = star.read_all(
        "bronze.orders", "silver.orders", "gold.fact_sales"
    )
    with pytest.raises(LayerReconciliationError):
        reconcile_layers(bronze_df, silver_df.limit(0), fact_df.limit(0))
    with pytest.raises(LayerReconciliationError):
        reconcile_layers(
            bronze_df,
            silver_df,
            fact_df.withColumn("sales_amount", col("sales_amount") + 1),
        )


@pytest.mark.usefixtures("either_way")
def test_history_audit_counts_each_violation_type(spark):
    valid_rows = [
        (1, None, 0, False),
        *[(1, day, day + 1, False) for day in range(60)],
        (1, 60, None, True),
    ]
    gap_rows = [(2, 1, 2, False), (2, 3, None, True)]
    overlap_rows = [(3, 1, 5, False), (3, 3, None, True)]
    duplicate_rows = [(4, 1, None, True)] * 2
    closed_rows = [(None, 1, 2, False)]
    schema = "id int, effective_start int, effective_end int, is_current boolean"
    audit = audit_history(
        create_df(
            spark,
            valid_rows + gap_rows + overlap_rows + duplicate_rows + closed_rows,
            schema,
        ),
        "id",
    ).first()
    assert audit.asDict() == {
        "members": 5,
        "versions": 69,
        "most_versions": 62,
        "gaps": 1,
        "overlaps": 2,
        "wrongly_flagged": 2,
        "closed_last": 1,
        "passed": False,
    }


def test_add_inferred_members_is_idempotent_and_preserves_existing_members(
    spark, lake, star
):
    for name in MEMBER_DIMENSIONS:
        lake.replace(f"gold.dim_{name}", star.read(f"gold.dim_{name}"))
    orders_df = star.read("silver.orders").withColumn(
        "product_id", lit(7).cast("bigint")
    )

    assert rows_of(
        add_inferred_members(lake, orders_df), "dimension", "business_id"
    ) == [("product", 7)]
    assert add_inferred_members(lake, orders_df).isEmpty()
    products = rows_of(
        lake.read("gold.dim_product"), "product_id", "product_name", "is_inferred"
    )
    assert products == [(1, "Lamp", None), (7, None, True)]


def test_stored_history_audit_fails_on_closed_last_version_or_overlap(spark, lake):
    customers_df, products_df = (
        lake.replace(f"bronze.{entity.name}", feed(spark, entity, {}))
        for entity in (CUSTOMERS, PRODUCTS)
    )
    lake.replace(
        "gold.dim_customer",
        customer_dimension(customers_df).withColumn("effective_end", now()),
    )
    lake.replace(
        "gold.dim_product_history",
        product_history(products_df).union(product_history(products_df)),
    )
    audit = rows_of(
        dimension_history_audit(spark, lake.root),
        "dimension",
        "overlaps",
        "closed_last",
        "passed",
    )
    assert audit == [
        ("dim_customer", 0, 1, False),
        ("dim_product_history", 1, 0, False),
    ]


def test_file_lineage_counts_voided_order_as_affecting_silver(spark):
    void_record = {
        "quantity": "0",
        "updated_date": "2026-02-01",
        "source_file": "void.csv",
    }
    stale_record = {
        "quantity": "0",
        "updated_date": "2025-01-01",
        "source_file": "old.csv",
    }
    lineage_df = trace_files(
        feed(spark, ORDERS, {}, {"order_id": 2}, void_record, stale_record), ORDERS
    )
    assert rows_of(lineage_df) == [
        ("first.csv", 2, 1, 0, Decimal(10)),
        ("old.csv", 1, 0, 0, 0),
        ("void.csv", 1, 0, 1, 0),
    ]


def create_feed_for_days(spark, entity, day_offsets):
    start_time = datetime(2026, 1, 1, tzinfo=UTC)
    return feed(
        spark,
        entity,
        *[
            {"ingest_timestamp": start_time + timedelta(offset)}
            for offset in day_offsets
        ],
    )


def test_volume_check_flags_five_week_outage_without_distorting_baseline(spark):
    volume_df = check_volumes(
        create_feed_for_days(spark, ORDERS, [*range(14), *range(49, 70), 69, 69]),
        date(2026, 3, 11),
    )
    verdicts = [verdict for _, verdict in rows_of(volume_df, "ingest_date", "verdict")]
    assert verdicts == ["no_history"] * 7 + ["usual"] * 7 + ["missing"] * 35 + [
        "usual"
    ] * 20 + ["high"]


def test_stale_feed_is_flagged_missing_through_latest_load_of_any_feed(spark, lake):
    for entity, num_days in ((ORDERS, 16), (CUSTOMERS, 40), (PRODUCTS, 0)):
        lake.replace(
            f"bronze.{entity.name}",
            create_feed_for_days(spark, entity, range(num_days)),
        )
    missing_df = delivery_volume_check(spark, lake.root).filter("verdict = 'missing'")
    assert rows_of(missing_df, "feed") == [("order_feed",)] * 24


@pytest.mark.parametrize("orders", [8_000, 16_000])
def test_version_conflict_partition_size_stays_bounded_as_feed_grows(
    spark, monkeypatch, orders
):
    monkeypatch.setattr(skew, "GATHERED_ROWS_PER_TASK", 1_000, raising=False)
    variants_df = feed(spark, ORDERS, {"quantity": "1"}, {"quantity": "2"}).drop(
        "order_id"
    )
    conflicts_df = find_version_conflicts(
        spark.range(orders).toDF("order_id").crossJoin(broadcast(variants_df)), ORDERS
    )
    assert rows_of(conflicts_df, "business_id", "variants") == [
        (order_id, 2) for order_id in range(orders)
    ]
    assert get_max_partition_fraction(conflicts_df) * 2 * orders < 1_250
