"""Tests for the business rules and query plans of the silver and gold layers."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.support import parse_utc_timestamp, feed, get_query_plan, rows_of
from tillhouse.entities import CUSTOMERS, ORDERS, PRODUCTS, STORES
from tillhouse.plans import dimensions, silver
from tillhouse.plans.star import Star
from tillhouse.sources.feeds import Feeds

JANUARY = {"updated_date": "2026-01-01"}
FEBRUARY = {"updated_date": "2026-02-01"}


def create_star(spark, rows_by_entity) -> Star:
    return Star(
        spark,
        Feeds(lambda entity: feed(spark, entity, *rows_by_entity.get(entity, [{}]))),
    )


def test_product_falls_back_to_last_valid_price(spark):
    products_df = feed(
        spark, PRODUCTS, JANUARY | {"price": 10.0}, FEBRUARY | {"price": 0.004}
    )
    assert rows_of(silver.current_products(products_df), "price") == [(Decimal(10),)]


@pytest.mark.parametrize("voiding", [{"quantity": "0"}, {"unit_price": "free"}])
def test_invalid_latest_version_voids_order(spark, voiding):
    assert silver.current_orders(
        feed(spark, ORDERS, JANUARY, FEBRUARY | voiding)
    ).isEmpty()


def test_null_ids_deduplicate_to_one_member_with_null_key(spark):
    star = create_star(
        spark, {STORES: [{"store_id": None, "store_name": name} for name in "ba"]}
    )
    assert rows_of(star.read("gold.dim_store"), "store_key", "store_name") == [
        (None, "a")
    ]


def test_strict_mode_reports_unparseable_value(spark):
    assert silver.current_orders(
        feed(spark, ORDERS, {"order_date": None}), strict=True
    ).collect()
    with pytest.raises(PySparkException, match="unreadable quantity: 'two'"):
        silver.current_orders(
            feed(spark, ORDERS, JANUARY | {"quantity": "two"}, FEBRUARY), strict=True
        ).collect()


def test_orders_keep_one_product_and_order_lines_keep_all(spark):
    orders_df = feed(
        spark, ORDERS, {"product_id": 1}, {"product_id": 2}, {"product_id": 2}
    )
    assert rows_of(silver.current_orders(orders_df), "product_id") == [(1,)]
    assert rows_of(silver.current_order_lines(orders_df), "product_id", "quantity") == [
        (1, 1),
        (2, 1),
    ]


def test_sale_references_customer_version_as_of_order_date(spark):
    order_dates = [
        "2025-12-31",
        "2026-01-01",
        "2026-01-31 23:59:59",
        "2026-02-01",
        "2026-06-01",
        None,
    ]
    star = create_star(
        spark,
        {
            CUSTOMERS: [{"updated_date": None}, JANUARY, FEBRUARY],
            ORDERS: [
                {"order_id": order_id, "order_date": order_date}
                for order_id, order_date in enumerate(order_dates)
            ],
        },
    )
    keys_by_start = dict(
        rows_of(star.read("gold.dim_customer"), "effective_start", "customer_key")
    )
    jan_key = keys_by_start[parse_utc_timestamp("2026-01-01")]
    feb_key = keys_by_start[parse_utc_timestamp("2026-02-01")]
    fact_rows = rows_of(star.read("gold.fact_sales"), "order_id", "customer_key")
    assert fact_rows == list(
        enumerate([None, jan_key, jan_key, feb_key, feb_key, None])
    )


def test_fact_retains_cancelled_and_orphaned_sales(spark):
    order = {
        "product_id": 9,
        "store_id": None,
        "quantity": "3",
        "order_status": " CANCELLED",
    }
    fact_df = create_star(spark, {ORDERS: [order], STORES: [{"store_id": None}]}).read(
        "gold.fact_sales"
    )
    columns = ["product_key", "store_key", "date_key", "sales_amount", "order_status"]
    assert rows_of(fact_df, *columns) == [
        (None, None, 20260110, Decimal(30), "Cancelled")
    ]


def test_date_dimension_has_no_gaps_and_uses_iso_weeks(spark):
    orders = [
        {"order_id": 1, "order_date": "2026-12-30 23:00:00"},
        {"order_id": 2, "order_date": "2027-01-01"},
    ]
    dim_date_df = (
        create_star(spark, {ORDERS: orders}).read("gold.dim_date").drop("full_date")
    )
    assert rows_of(dim_date_df) == [
        (20261230, 2026, 4, 12, "December", 53, 30, "Wednesday"),
        (20261231, 2026, 4, 12, "December", 53, 31, "Thursday"),
        (20270101, 2027, 1, 1, "January", 53, 1, "Friday"),
    ]


@pytest.mark.usefixtures("plain_shuffles")
class TestPlans:
    @pytest.fixture
    def star(self, spark, data_dir) -> Star:
        return Star.open(spark, str(data_dir / "sf0.001"))

    def test_superseded_orders_are_dropped_before_single_shuffle(self, star, capsys):
        plan = get_query_plan(silver.current_orders(star.read("bronze.orders")), capsys)
        assert plan.count(") Exchange") == 1
        assert plan.index(") WindowGroupLimit") < plan.index(") Exchange")
        assert "source_file" not in plan

    def test_customer_dimension_uses_single_shuffle(self, star, capsys):
        assert (
            get_query_plan(
                dimensions.customer_dimension(star.read("bronze.customers")), capsys
            ).count(") Exchange")
            == 1
        )

    def test_fact_plan_has_no_forced_broadcast_or_python_udfs(self, star, capsys):
        plan = get_query_plan(star.read("gold.fact_sales"), capsys)
        assert not [
            node
            for node in ("Broadcast", "Cartesian", "SinglePartition", "Python", "Arrow")
            if node in plan
        ]
