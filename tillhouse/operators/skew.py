"""Data skew handling: hot key detection and salted joins.

A *slice* is a fraction of the average rows per task, small enough that hashing a few slices to the
same task causes negligible skew. A key that fills ``HOT_KEY_MIN_SLICES`` slices is *hot* and is split
across tasks. The sample used to detect hot keys only affects partitioning, so results are the same
regardless of which rows are sampled.
"""

import math
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
)

from tillhouse.operators.frames import null_safe_join
from tillhouse.session import get_parallelism, is_auto_broadcastable

MIN_SLICE_ROWS_SETTING = "spark.tillhouse.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 12_500
SLICES_PER_TASK = 16
HOT_KEY_MIN_SLICES = 4
MAX_SLICES = 65_536
SAMPLED_ROWS_PER_SLICE = 16
GATHERED_ROWS_PER_TASK = 250_000


class SliceBoundaries(NamedTuple):
    """The hot keys, each with ``_cuts``: the ascending sort key values at which a new slice begins."""

    hot_keys: DataFrame
    most_per_key: int


class KeySample:
    """A uniform sample of a table, used to detect hot keys.

    ``rows`` is counted once and rescanned on each ``salts`` or ``cuts`` call, so pass a materialized table
    or a simple projection of one. Results hold at most ``MAX_SLICES`` values regardless of table size,
    which makes them safe to broadcast. They are ``None`` if no key is hot.
    """

    def __init__(self, rows: DataFrame, min_slice_rows: int = DEFAULT_MIN_SLICE_ROWS):
        self._rows = rows
        self._min_slice_rows = min_slice_rows
        self._spark = rows.sparkSession

    def salts(self, keys: Sequence[str]) -> DataFrame | None:
        """Return each hot key with its salt count, ``_salts``: the number of slices it fills."""
        if self._fits_one_task:
            return None
        salt_count = (
            ceil(count("*") / self._sampled_per_slice).cast("int").alias("_salts")
        )
        hot_keys = (
            self._draw(*keys)
            .groupBy(*keys)
            .agg(salt_count)
            .filter(col("_salts") > HOT_KEY_MIN_SLICES)
        )
        collected = hot_keys.limit(self._slices).toArrow()
        return self._broadcast(collected, hot_keys) if collected.num_rows else None

    def cuts(self, keys: Sequence[str], position: Column) -> SliceBoundaries | None:
        """Return each hot key's slice boundaries along the sort key ``position``."""
        if self._fits_one_task:
            return None
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_position"))
        hot_keys = (
            self._draw(*keys, position.alias("_position"))
            .withColumn("_ends_slice", row_number % self._sampled_per_slice == 0)
            .filter("_ends_slice")
            .limit(self._slices)
            .groupBy(*keys)
            .agg(sort_array(collect_list("_position")).alias("_cuts"))
            .filter(size("_cuts") >= HOT_KEY_MIN_SLICES)
        )
        collected = hot_keys.toArrow()
        return (
            SliceBoundaries(
                self._broadcast(collected, hot_keys), max(map(len, collected["_cuts"]))
            )
            if collected.num_rows
            else None
        )

    def gather(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition ``rows`` by key into partitions of bounded size, assuming roughly the sampled table's row count.

        Spark sizes tasks by compressed bytes and never creates more than the session's shuffle partitions, but
        grouping mostly distinct rows takes many times those bytes in memory.
        """
        num_partitions = math.ceil(self._row_count / GATHERED_ROWS_PER_TASK)
        if num_partitions <= 1:
            return rows.repartition(*keys)
        return rows.repartition(
            max(num_partitions, self._spark.sparkContext.defaultParallelism), *keys
        )

    @cached_property
    def _row_count(self) -> int:
        return self._rows.count()

    @cached_property
    def _slices(self) -> int:
        min_slice_rows = int(
            self._spark.conf.get(MIN_SLICE_ROWS_SETTING, str(self._min_slice_rows))
        )
        return min(
            self._row_count // min_slice_rows,
            SLICES_PER_TASK * get_parallelism(self._spark),
            MAX_SLICES,
        )

    @property
    def _fits_one_task(self) -> bool:
        return self._slices < SLICES_PER_TASK

    @property
    def _slice_rows(self) -> int:
        return math.ceil(self._row_count / self._slices)

    @property
    def _sampled_per_slice(self) -> int:
        return min(SAMPLED_ROWS_PER_SLICE, self._slice_rows)

    def _draw(self, *columns: Column | str) -> DataFrame:
        return self._rows.sample(
            self._sampled_per_slice / self._slice_rows, seed=0
        ).select(*columns)

    def _broadcast(self, collected: pa.Table, source_df: DataFrame) -> DataFrame:
        """Broadcast collected rows, so that both sides of a join and every retried task see the same data."""
        return broadcast(self._spark.createDataFrame(collected, source_df.schema))


def gather_unless_hot(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, so that later steps on these keys or a superset of them reuse this shuffle.

    If any key is hot, the rows are returned unchanged, and each of those steps reduces them before its own
    shuffle. ``rows`` is sampled, so it should be a materialized table or a simple projection of one.
    """
    sample = KeySample(rows)
    return sample.gather(rows, keys) if sample.salts(keys) is None else rows


def salted_join(
    rows: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    sample: KeySample | None = None,
) -> DataFrame:
    """Join many ``rows`` to few ``members`` per key, salting hot keys to spread them across tasks.

    ``members`` gets no broadcast hint: Spark broadcasts it if it is small enough, making skew irrelevant.
    Otherwise the rows of each hot key, including null, are spread over one salt per slice they fill,
    and the matching ``members`` are replicated once per salt.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. If ``rows`` is expensive to compute,
    pass the ``sample`` of a materialized table with the same keys.
    """
    salts = (
        None
        if is_auto_broadcastable(members)
        else (sample or KeySample(rows)).salts(keys)
    )
    join_keys = list(keys)
    if salts is not None:
        salt_count = coalesce("_salts", lit(1))
        # Salting by input partition is stable under retries and also separates identical rows.
        row_salt = pmod(spark_partition_id(), salt_count)
        exploded_salts = explode(sequence(lit(0), salt_count - 1))
        rows = (
            null_safe_join(rows, salts, keys, "left")
            .withColumn("_salt", row_salt)
            .drop("_salts")
        )
        members = (
            null_safe_join(members, salts, keys, "left")
            .withColumn("_salt", exploded_salts)
            .drop("_salts")
        )
        join_keys.append("_salt")
    joined = (
        null_safe_join(rows, members, join_keys, how)
        if nulls_match
        else rows.join(members, join_keys, how)
    )
    return joined.drop("_salt")
