"""SCD Type 2 history: build versions with validity periods and run point-in-time lookups against them.

A version is valid from ``effective_start`` (inclusive) to ``effective_end`` (exclusive). A null end
means that it is still valid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    isnull,
    last,
    lit,
    sequence,
    struct,
    timestamp_micros,
    when,
)

from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.frames import union_all
from tillhouse.operators.ordered import (
    OrderedGroups,
    next_row,
    previous_row,
    running_count,
)
from tillhouse.operators.skew import KeySample

_END_OF_TIME_MICROS = 2**63 - 1


def build_scd2_history(df: DataFrame, key: str, time_column: str) -> DataFrame:
    """Build one version per key and distinct ``time_column`` value, which becomes its ``effective_start``.

    Each version ends where the next begins, and only the latest has ``is_current`` set. Null is a valid key,
    and null timestamps sort first. Ties on key and timestamp are broken by the remaining columns.
    """
    groups = OrderedGroups([key], [time_column], KeySample(df))
    deduplicated = first_per_key(groups.gather_unless_hot(df), [key, time_column])
    versions = groups.scan(deduplicated, _next=next_row(time_column))
    return versions.select(
        *[column for column in df.columns if column != time_column],
        col(time_column).alias("effective_start"),
        col("_next")[time_column].alias("effective_end"),
        isnull("_next").alias("is_current"),
    )


def collapse_history(
    history: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Merge consecutive versions whose ``attributes`` are unchanged.

    ``merged_versions`` counts the original versions that each remaining one covers.
    """
    groups = OrderedGroups([key], ["effective_start"], KeySample(history))
    numbered = groups.scan(
        history, _number=running_count(), _previous=previous_row(*attributes)
    )
    flagged = numbered.withColumn(
        "_opens", ~struct(*attributes).eqNullSafe(col("_previous"))
    )
    # Keep each key's current version even if unchanged: its row number gives the length of the last run.
    boundaries = groups.scan(
        flagged.filter("_opens OR is_current").drop("_previous"),
        _next=next_row("effective_start", "_number", "_opens"),
    )
    has_next_run = coalesce("_next._opens", lit(False))
    last_row_number = coalesce("_next._number", "_number") - has_next_run.cast("int")
    collapsed = boundaries.filter("_opens").withColumns(
        {
            "effective_end": when(has_next_run, col("_next.effective_start")),
            "is_current": ~has_next_run,
            "merged_versions": last_row_number - col("_number") + 1,
        }
    )
    return collapsed.select(*history.columns, "merged_versions")


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    key: str,
    time_column: str,
    columns: Sequence[str],
    event_id: Column | str,
) -> DataFrame:
    """Add ``columns`` from the version valid at each event's ``time_column``, or nulls if there is none.

    A range join would compare every event of a key with every version of it. Instead, both are
    unioned and sorted by time, and the latest version is forward-filled onto each event. Hot keys are
    split into time slices, with each version replicated to every slice it overlaps; events that share
    a timestamp are split by ``event_id``. Null keys, null timestamps and versions without a start
    never match.
    """
    versions = history.dropna(subset=[key, "effective_start"]).select(
        key,
        col("effective_start").alias(time_column),
        lit(None).cast("int").alias("_tie"),
        struct(col("effective_end").alias("_end"), *columns).alias("_version"),
    )
    # Versions have a null tiebreaker, so they sort before events with the same timestamp.
    order_by = [time_column, "_tie"]
    tagged_events = events.withColumn("_tie", F.hash(event_id))
    groups = OrderedGroups(
        [key], order_by, KeySample(union_all([tagged_events, versions]))
    )
    if groups.has_hot_keys:
        dfs = [
            groups.with_slice(tagged_events, "_slice", order_by),
            _replicate_across_slices(versions, groups, time_column),
        ]
        window = Window.partitionBy(key, "_slice").orderBy(*order_by)
    else:
        dfs = [tagged_events, versions]
        window = Window.partitionBy(key).orderBy(*order_by)

    latest_version = last("_version", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = (
        union_all(dfs).withColumn("_version", latest_version).filter("_tie IS NOT NULL")
    )
    valid_version = when(
        isnull("_version._end") | (col(time_column) < col("_version._end")),
        col("_version"),
    )
    return matched.select(
        *events.columns, *[valid_version[column].alias(column) for column in columns]
    )


def _replicate_across_slices(
    versions: DataFrame, groups: OrderedGroups, time_column: str
) -> DataFrame:
    end = coalesce("_version._end", timestamp_micros(lit(_END_OF_TIME_MICROS)))
    slice_ranges = groups.with_slice(versions, "_first", [time_column, "_tie"])
    slice_ranges = groups.with_slice(slice_ranges, "_last", [end, "_tie"])
    return slice_ranges.withColumn(
        "_slice", explode_outer(sequence("_first", "_last"))
    ).drop("_first", "_last")
