"""Deterministic deduplication: keep one row per key, regardless of input order.

Ties are broken by the remaining columns from left to right, ascending with nulls last.

Spark plans ``row_number() = 1`` as a window group limit that runs both before and after the shuffle,
so each map task shuffles at most one row per key, even for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    first,
    monotonically_increasing_id,
    row_number,
    struct,
)

from tillhouse.operators.skew import KeySample, salted_join
from tillhouse.sources.scratch import materialize


def dedup_sort_order(
    df: DataFrame, keys: Sequence[str], time_col: str | None = None
) -> list[Column]:
    """Return the sort order that puts each key's preferred row first: the latest, if ``time_col`` is given."""
    tiebreakers = [
        asc_nulls_last(column)
        for column in df.columns
        if column not in keys and column != time_col
    ]
    return [desc_nulls_last(time_col), *tiebreakers] if time_col else tiebreakers


def first_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first row per key, ordered by the non-key columns. Null is treated as a regular key value."""
    return _deduplicate_by_order(df, keys, dedup_sort_order(df, keys))


def latest_per_key(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the latest row per key by ``time_col``. Null timestamps sort last."""
    return _deduplicate_by_order(df, keys, dedup_sort_order(df, keys, time_col))


def with_latest_record(
    df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``latest``, a struct of ``columns`` from the row ``latest_per_key`` keeps, and an ``is_latest`` flag.

    Only one row per key is flagged ``is_latest``, even if it has exact duplicates.
    """
    sample = KeySample(df)
    record = struct(*columns)
    if sample.salts(keys) is None:
        window = Window.partitionBy(*keys).orderBy(
            *dedup_sort_order(df, keys, time_col)
        )
        latest_record = first(record).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {"latest": latest_record, "is_latest": row_number().over(window) == 1}
        )

    # The row id distinguishes exact duplicates. Materialize it so that it cannot change between reads.
    with_row_id = materialize(df.withColumn("_row", monotonically_increasing_id()))
    latest_df = latest_per_key(with_row_id, keys, time_col).select(
        *keys, record.alias("latest"), col("_row").alias("_winner")
    )
    joined = salted_join(with_row_id, latest_df, keys, nulls_match=True, sample=sample)
    return joined.select(*df.columns, "latest", expr("_row = _winner AS is_latest"))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def _deduplicate_by_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
