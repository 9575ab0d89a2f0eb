"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

from tests.support import parse_utc_timestamp, create_df, rows_of
from tillhouse.reports.estimates import (
    PERCENTILES,
    SKETCH_PRECISION,
    estimate_amount_percentiles,
    daily_buyer_sketches,
    estimate_distinct_buyers,
)
from tillhouse.reports.queries import approx_amount_percentiles, approx_distinct_buyers

RANK_ERROR = 0.005
SKETCH_HEADER_BYTES = 40


def assert_percentiles_within_tolerance(
    estimates: list[Decimal], sorted_amounts: list[Decimal]
) -> None:
    for quantile, estimate in zip(PERCENTILES.values(), estimates, strict=True):
        assert estimate in sorted_amounts
        assert bisect_left(sorted_amounts, estimate) <= (quantile + RANK_ERROR) * len(
            sorted_amounts
        )
        assert bisect_right(sorted_amounts, estimate) >= (quantile - RANK_ERROR) * len(
            sorted_amounts
        )


def test_sketches_have_bounded_size_and_count_returning_buyers_once(spark):
    orders_df = spark.range(600_000).selectExpr(
        "id div 2 AS customer_id",
        "1 AS store_id",
        "timestamp_seconds(id % 2 * 86400) AS order_date",
    )
    sketches_df = daily_buyer_sketches(
        orders_df, create_df(spark, [(1, "West")], "store_id int, region string")
    )
    max_sketch_bytes = max(
        len(sketch) for (sketch,) in rows_of(sketches_df, "buyer_sketch")
    )
    assert max_sketch_bytes <= 2**SKETCH_PRECISION + SKETCH_HEADER_BYTES
    estimates = dict(rows_of(estimate_distinct_buyers(sketches_df), "period", "buyers"))
    assert list(estimates) == ["1970", "1970-01", "1970-01-01", "1970-01-02"]
    assert all(abs(n_buyers / 300_000 - 1) < 0.03 for n_buyers in estimates.values())


def test_percentiles_preserve_decimal_precision_for_large_group_of_large_amounts(spark):
    amounts = [Decimal(n**4) + Decimal("0.37") for n in range(30_000)]
    sales = [(1, parse_utc_timestamp("2026-01-01"), amount) for amount in amounts]
    orders_df = create_df(
        spark, sales, "product_id int, order_date timestamp, order_amount decimal(23,2)"
    )
    estimates_df = estimate_amount_percentiles(
        orders_df, create_df(spark, [], "product_id int, category string")
    )
    assert_percentiles_within_tolerance(*rows_of(estimates_df, *PERCENTILES), amounts)
