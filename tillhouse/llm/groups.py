"""Skew-tolerant joins and running sums over groups of any size, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.frames import null_safe_join
from tillhouse.operators.skew import MAX_SLICES, SLICES_PER_TASK
from tillhouse.session import get_parallelism
from tillhouse.sources.scratch import materialize

MAX_BROADCAST_KEY_BYTES = 128 << 20
BYTES_PER_KEY = 64


def join_groups(
    df: DataFrame, groups: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join ``df`` to ``groups`` on ``key`` with a null-safe inner join, salting skewed keys.

    ``groups`` must be materialized, with one row per ``key`` and the group's row count in ``n_rows``. Groups larger
    than one task slice are salted by hashing the ``spread_by`` column. There are at most ``MAX_SLICES``
    such hot keys, and only they are explicitly broadcast.
    """
    num_slices = min(SLICES_PER_TASK * get_parallelism(df.sparkSession), MAX_SLICES)
    rows_per_slice = (groups.agg(F.sum("n_rows")).first()[0] or 0) // num_slices + 1
    num_salts = ceil(col("n_rows") / rows_per_slice)
    hot_keys = broadcast(
        groups.filter(num_salts > 1).select(key, num_salts.alias("_salts"))
    )
    row_salt = pmod(xxhash64(spread_by), coalesce("_salts", lit(1)))
    salted_rows = null_safe_join(df, hot_keys, [key], "left").withColumn(
        "_salt", row_salt
    )
    salted_groups = groups.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted_rows, salted_groups, [key, "_salt"]).drop(
        "_salt", "_salts"
    )


def drop_groups(
    df: DataFrame, groups: DataFrame, key: str, flag_column: str, spread_by: str
) -> DataFrame:
    """Drop rows whose group is flagged in ``flag_column``. Every row of ``df`` must have a match in ``groups``.

    If the flagged keys fit within the broadcast limit, a broadcast anti join avoids shuffling ``df`` regardless of
    the number of groups. Otherwise, this falls back to ``join_groups`` and a filter.
    """
    flagged_keys = groups.filter(flag_column).select(key)
    key_bytes = coalesce(octet_length(col(key).cast("string")), lit(0)) + BYTES_PER_KEY
    if (flagged_keys.agg(F.sum(key_bytes)).first()[0] or 0) <= MAX_BROADCAST_KEY_BYTES:
        filtered_rows = null_safe_join(df, broadcast(flagged_keys), [key], "left_anti")
    else:
        filtered_rows = join_groups(df, groups, key, spread_by).filter(
            ~col(flag_column)
        )
    return filtered_rows.select(*df.columns)


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column
) -> DataFrame:
    """Add an inclusive running sum for each of ``values``, grouped by ``keys`` or global if ``keys`` is empty.

    Rows are range-partitioned, so a hot key spans many tasks. Each partition computes local sums and adds the totals
    of the preceding partitions. ``order_by`` must be unique within each key, and ``values`` must not be null.
    """
    # Spark samples the range boundaries, so materialize to keep partition assignments stable.
    partitioned_rows = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_totals = partitioned_rows.groupBy(*keys, "_range").agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in values]
    )
    # Only a partition's first key can start in an earlier partition, so each has at most one non-null offset.
    offsets = partition_totals.select(
        *keys,
        "_range",
        when(count("*").over(preceding_window) > 0, preceding_totals).alias("_before")
    )
    joined = null_safe_join(
        partitioned_rows,
        broadcast(offsets.filter("_before IS NOT NULL")),
        [*keys, "_range"],
        "left",
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(value).over(running_window) + coalesce(col("_before")[name], lit(0))
        for name, value in values.items()
    }
    return joined.withColumns(running_sums).drop("_range", "_before")
