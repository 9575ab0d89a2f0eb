import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from tests.support import get_max_partition_fraction, get_query_plan, rows_of
from tillhouse.llm.groups import drop_groups, join_groups, with_running_sums
from tillhouse.sources.scratch import materialize


def create_skewed_df(spark):
    return spark.range(20_000).selectExpr(
        "id", "if(id % 2 = 0, NULL, id % 997) AS key", "id % 7 AS value"
    )


def test_running_sums_match_window_function_and_split_hot_key(spark, plain_shuffles):
    df = create_skewed_df(spark)
    for keys in (["key"], []):
        result_df = with_running_sums(df, keys, [desc("id")], total=col("value"))
        expected_df = df.withColumn(
            "total", F.sum("value").over(Window.partitionBy(*keys).orderBy(desc("id")))
        )
        assert rows_of(result_df) == rows_of(expected_df)
        assert get_max_partition_fraction(result_df) < 0.45


def test_join_groups_salts_hot_key(spark, plain_shuffles):
    df = create_skewed_df(spark)
    groups_df = (
        df.filter("key IS DISTINCT FROM 5")
        .groupBy("key")
        .agg(count("*").alias("n_rows"))
    )
    joined_df = join_groups(df, groups_df, "key", spread_by="id")
    group_sizes = dict(rows_of(groups_df))
    assert rows_of(joined_df) == [
        (*row, group_sizes[row[1]]) for row in rows_of(df) if row[1] != 5
    ]
    assert get_max_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize("few_enough", [True, False])
@pytest.mark.parametrize("unwanted", ["key <=> 5", "key IS NULL OR key < 100", "false"])
def test_drop_groups_shuffles_only_when_keys_exceed_broadcast_limit(
    spark, plain_shuffles, monkeypatch, capsys, few_enough, unwanted
):
    if not few_enough:
        monkeypatch.setattr("tillhouse.llm.groups.MAX_BROADCAST_KEY_BYTES", -1)
    df = create_skewed_df(spark)
    groups_df = materialize(
        df.groupBy("key").agg(
            count("*").alias("n_rows"), expr(unwanted).alias("unwanted")
        )
    )
    filtered_df = drop_groups(df, groups_df, "key", "unwanted", spread_by="id")
    assert rows_of(filtered_df) == rows_of(df.filter(f"NOT ({unwanted})"))
    assert ("hashpartitioning" not in get_query_plan(filtered_df, capsys)) == few_enough
    assert few_enough or get_max_partition_fraction(filtered_df) < 0.25
