"""Test that skew handling preserves operator results and distributes hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
    timestamp_seconds,
    when,
)

from tests.support import create_df, get_max_partition_fraction, get_query_plan, rows_of
from tillhouse.operators.dedup import with_latest_record
from tillhouse.operators.frames import null_safe_join
from tillhouse.operators.history import as_of_join, build_scd2_history
from tillhouse.operators.ordered import (
    OrderedGroups,
    next_row,
    previous_row,
    running_count,
    running_max,
    running_sum,
)
from tillhouse.operators.skew import KeySample, salted_join
from tillhouse.plans.facts import LINE_GRAIN, with_customer_version
from tillhouse.session import using_settings

pytestmark = pytest.mark.usefixtures("tiny_slices", "plain_shuffles")

# Half of the skewed rows share one key. With no skew, each of the eight partitions would hold 0.125 of the rows.
MAX_PARTITION_FRACTION = 0.25


@pytest.fixture(params=[1, None])
def skewed(request, spark):
    key = when(col("id") % 2 == 0, lit(request.param)).otherwise(col("id") + 1)
    return spark.range(8_000, numPartitions=32).select(
        "id", key.alias("key"), timestamp_seconds("id").alias("time")
    )


def test_uniform_distribution_has_no_hot_keys(spark):
    sample = KeySample(spark.range(8_000).selectExpr("id", "id div 4 AS key"))
    assert sample.salts(["key"]) is None
    assert sample.cuts(["key"], col("id")) is None


@pytest.mark.parametrize(
    ("how", "nulls_match"),
    [("left", False), ("inner", True), ("left_semi", True), ("left_anti", False)],
)
def test_salted_join_matches_unsalted_join(spark, skewed, how, nulls_match):
    lookup_df = create_df(
        spark,
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (-5, "e")],
        "key bigint, label string",
    )
    expected_df = (
        null_safe_join(skewed, lookup_df, ["key"], how)
        if nulls_match
        else skewed.join(lookup_df, "key", how)
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], how, nulls_match=nulls_match)
    assert rows_of(salted_df, *expected_df.columns) == rows_of(expected_df)


def test_salted_join_distributes_hot_key(spark, skewed):
    lookup_df = spark.range(8_000).selectExpr("id AS key", "-id AS label")
    assert get_max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.5
    assert (
        get_max_partition_fraction(salted_join(skewed, lookup_df, ["key"]))
        < MAX_PARTITION_FRACTION
    )


def test_broadcast_join_skips_salting_and_shuffle(spark, skewed, capsys):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        small_join_df, large_join_df = (
            salted_join(skewed, spark.range(size).toDF("key"), ["key"])
            for size in (10, 100_000)
        )
        small_join_plan = get_query_plan(small_join_df, capsys)
        large_join_plan = get_query_plan(large_join_df, capsys)
    assert "_salt" not in small_join_plan and ") Exchange" not in small_join_plan
    assert "_salt" in large_join_plan


def test_scd2_history_distributes_hot_key(skewed):
    assert (
        get_max_partition_fraction(build_scd2_history(skewed, "key", "time"))
        < MAX_PARTITION_FRACTION
    )


def test_as_of_join_distributes_events_with_same_timestamp(skewed):
    events_df = skewed.withColumn("time", timestamp_seconds(lit(4_000)))
    history_df = skewed.selectExpr(
        "key",
        "id AS version",
        "time AS effective_start",
        "time + INTERVAL 2 SECONDS AS effective_end",
    )
    assert (
        get_max_partition_fraction(
            as_of_join(events_df, history_df, "key", "time", ["version"], "id")
        )
        < MAX_PARTITION_FRACTION
    )


def test_with_latest_record_distributes_duplicates_and_flags_one_per_key(skewed):
    flagged_df = with_latest_record(
        skewed.select("key", lit(0).alias("time")), ["key"], "time", ["time"]
    )
    assert get_max_partition_fraction(flagged_df) < MAX_PARTITION_FRACTION
    assert flagged_df.filter("is_latest").count() == 4_001


def test_scan_with_hot_keys_matches_window_functions(spark):
    rng = random.Random(3)
    keys = [1, 1, 1, None, None, *range(2, 6)]
    days = [None, *range(40)]
    data = [
        (rng.choice(keys), rng.choice(days), n, rng.choice([None, n, -n]))
        for n in range(900)
    ]
    data += [(100 + n, n, n, n) for n in range(20)]
    df = create_df(spark, data, "key int, day int, number int, value int")
    groups = OrderedGroups(["key"], ["day", "number"], KeySample(df))
    assert groups.has_hot_keys

    scanned_df = groups.scan(
        df,
        place=running_count(),
        sum=running_sum("value"),
        max=running_max("value"),
        before=previous_row("value"),
        after=next_row("value"),
    )
    window = Window.partitionBy("key").orderBy("day", "number")
    value_struct = struct("value")
    window_functions = [
        row_number(),
        F.sum("value"),
        F.max("value"),
        lag(value_struct),
        lead(value_struct),
    ]
    assert rows_of(scanned_df) == rows_of(
        df.select("*", *[function.over(window) for function in window_functions])
    )


def test_customer_version_lookup_distributes_lines_of_large_order(spark):
    lines_df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS order_id", "id AS product_id"
    )
    lines_df = lines_df.selectExpr(
        "*", "order_id AS customer_id", "timestamp'2026-01-02' AS order_date"
    )
    effective_period_sql = (
        "timestamp'2026-01-01' AS effective_start, timestamp(NULL) AS effective_end"
    )
    history_df = spark.sql(
        f"SELECT 0L AS customer_id, 'key' AS customer_key, {effective_period_sql}"
    )
    joined_df = with_customer_version(
        lines_df, history_df, "customer_key", grain=LINE_GRAIN
    )
    assert joined_df.filter("customer_key = 'key'").count() == 10_000
    assert get_max_partition_fraction(joined_df) < MAX_PARTITION_FRACTION
