"""Skew-tolerant window functions.

A standard window sorts each key in a single task. Here a hot key is range-partitioned into slices by
its sort order. The window is evaluated per slice, then combined with a one-row summary of the key's
other slices. Without hot keys, the plan is a standard window.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    first,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillhouse.operators.frames import null_safe_join
from tillhouse.operators.skew import KeySample


class Scan(NamedTuple):
    """A window function decomposed so that it can be computed per slice.

    within: computes the local result from a window over one slice's rows.
    summary: aggregates one slice for use by the others, given each row's sort key.
    across: computes the other slices' contribution from the summaries and a window over them.
    combine: merges ``within`` and ``across``; the latter is null if no other slice contributes.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _running_aggregate(
    value: Column | str, aggregate: Callable, combine: Callable
) -> Scan:
    return Scan(
        within=lambda window: aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _: aggregate(value),
        across=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=combine,
    )


def running_sum(value: Column | str) -> Scan:
    """Compute the cumulative sum of ``value`` through the current row."""
    return _running_aggregate(
        value,
        F.sum,
        lambda local, preceding: coalesce(local + preceding, local, preceding),
    )


def running_count() -> Scan:
    """Compute the 1-based row number within each key."""
    return running_sum(lit(1))


def running_max(value: Column | str) -> Scan:
    """Compute the cumulative maximum of ``value`` through the current row."""
    return _running_aggregate(value, F.max, greatest)


def first_row(*columns: str) -> Scan:
    """Get ``columns`` from the key's first row as a struct."""
    values = struct(*columns)
    return Scan(
        within=lambda window: first(values).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda sort_key: min_by(values, sort_key),
        across=lambda summary, window: first(summary).over(window),
        combine=lambda local_first, global_first: coalesce(global_first, local_first),
    )


def _adjacent_row(
    columns: Sequence[str], offset_func: Callable, boundary_agg: Callable
) -> Scan:
    values = struct(*columns)
    return Scan(
        within=lambda window: offset_func(values).over(window),
        summary=lambda sort_key: boundary_agg(values, sort_key),
        across=lambda summary, window: offset_func(summary).over(window),
        combine=coalesce,
    )


def previous_row(*columns: str) -> Scan:
    """Get ``columns`` from the previous row (lag) as a struct; null for a key's first row."""
    return _adjacent_row(columns, lag, max_by)


def next_row(*columns: str) -> Scan:
    """Get ``columns`` from the next row (lead) as a struct; null for a key's last row."""
    return _adjacent_row(columns, lead, min_by)


class OrderedGroups:
    """Rows partitioned by ``keys`` and sorted by ``order_by``, ascending with nulls first.

    ``order_by`` should be unique within a key: rows with the same sort key cannot be split across
    slices, so deduplicate first. ``sample`` can come from any table with the same keys and sort columns.
    """

    def __init__(
        self, keys: Sequence[str], order_by: Sequence[Column | str], sample: KeySample
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        self._sample = sample
        self._cuts = sample.cuts(keys, _sort_key(order_by))

    @property
    def has_hot_keys(self) -> bool:
        return self._cuts is not None

    def gather_unless_hot(self, df: DataFrame) -> DataFrame:
        """Repartition by key if no key is hot, so that deduplication and windowing share one shuffle."""
        return df if self.has_hot_keys else self._sample.gather(df, self._keys)

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add a column to ``df`` for each named window function in ``scans``."""
        if not self.has_hot_keys:
            key_window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return df.withColumns(
                {name: scan.within(key_window) for name, scan in scans.items()}
            )

        slice_keys = [*self._keys, "_slice"]
        sliced = self.with_slice(df, "_slice", self._order)
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self._order)
        # Safe to broadcast: there is one summary per hot-key slice, so at most two per boundary.
        joined = null_safe_join(
            sliced, broadcast(self._other_slices(sliced, scans)), slice_keys, "left"
        )
        results = {
            name: scan.combine(scan.within(slice_window), col("_across")[name])
            for name, scan in scans.items()
        }
        return joined.withColumns(results).drop("_slice", "_across")

    def with_slice(
        self, df: DataFrame, name: str, order_by: Sequence[Column | str]
    ) -> DataFrame:
        """Add column ``name`` with the index of the slice containing ``order_by``; null unless the key is hot.

        The binary search is unrolled to keep it in generated code, where the broadcast slice
        boundaries are read in place instead of being copied into each row.
        """
        is_hot = isnotnull("_cuts")
        df = null_safe_join(df, self._cuts.hot_keys, self._keys, "left")
        df = df.withColumns(
            {name: when(is_hot, 0), "_position": when(is_hot, _sort_key(order_by))}
        )
        for power in reversed(range(self._cuts.most_per_key.bit_length())):
            next_index = f"{name} + {2**power}"
            df = df.withColumn(
                name,
                expr(
                    f"if(get(_cuts, {next_index} - 1) <= _position, {next_index}, {name})"
                ),
            )
        return df.drop("_cuts", "_position")

    def _other_slices(self, sliced: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        sort_key = _sort_key(self._order)
        hot_rows = null_safe_join(
            sliced, self._cuts.hot_keys.select(*self._keys), self._keys, "left_semi"
        )
        summaries = hot_rows.groupBy(*self._keys, "_slice").agg(
            *[scan.summary(sort_key).alias(name) for name, scan in scans.items()]
        )
        summary_window = Window.partitionBy(*self._keys).orderBy("_slice")
        cross_slice_columns = [
            scan.across(col(name), summary_window).alias(name)
            for name, scan in scans.items()
        ]
        return summaries.select(
            *self._keys, "_slice", struct(*cross_slice_columns).alias("_across")
        )


def _sort_key(order_by: Sequence[Column | str]) -> Column:
    """Combine the sort columns into one struct whose comparison order matches their sort order."""
    columns = [
        col(column) if isinstance(column, str) else column for column in order_by
    ]
    return struct(
        *[column.alias(f"by_{index}") for index, column in enumerate(columns)]
    )
