"""Change data capture (CDC): the diff between two snapshots of a keyed table, as rows with a ``change_type``.

An added row is an 'insert' and a removed row is a 'delete'. An updated row appears twice, as
'update_before' (pre-image) and 'update_after' (post-image).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.frames import null_safe_join

# A projection that expands some columns from a compact representation to their storage format.
Expansion = Callable[[DataFrame], DataFrame]


def is_new_image() -> Column:
    return col("change_type").isin("insert", "update_after")


def get_post_images(change_log: DataFrame) -> DataFrame:
    """Return inserted rows and the new versions of updated rows."""
    return change_log.filter(is_new_image()).drop("change_type")


def get_pre_images(change_log: DataFrame) -> DataFrame:
    """Return deleted rows and the old versions of updated rows."""
    return change_log.filter(~is_new_image()).drop("change_type")


def as_inserts(df: DataFrame) -> DataFrame:
    """Return a change log that marks every row of ``df`` as an insert."""
    return df.withColumn("change_type", lit("insert"))


def classify_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest row per key with its ``action``: 'insert', 'update', 'delete' or 'unchanged'."""
    action = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("update")
    )
    joined = _join_snapshots(before, after, keys)
    return joined.withColumn("last", coalesce("new", "old")).select(
        "last.*", action.alias("action")
    )


def _join_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    row = struct(*before.columns)
    return null_safe_join(
        before.select(*keys, row.alias("old")),
        after.select(*keys, row.alias("new")),
        keys,
        "full",
    )


def build_change_log(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    expand: Expansion | None = None,
) -> DataFrame:
    """Return the change log from ``before`` to ``after``. Key and value comparisons are null-safe.

    ``expand`` is applied to ``after`` once it has been shuffled, and must not modify the keys.
    """
    joined = _join_snapshots(before, after, keys)
    if expand:
        expanded = expand(joined.select("old", "new", "new.*"))
        joined = expanded.select(
            "old", when(isnotnull("new"), struct(*before.columns)).alias("new")
        )
    images = joined.filter("NOT (old <=> new)").selectExpr(
        "inline(array(struct(old AS image, if(new IS NULL, 'delete', 'update_before') AS change_type),"
        " struct(new AS image, if(old IS NULL, 'insert', 'update_after') AS change_type)))"
    )
    return images.filter("image IS NOT NULL").select("image.*", "change_type")


def apply_changes(
    before: DataFrame, change_log: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``change_log`` to ``before`` and return the resulting snapshot."""
    unchanged = null_safe_join(
        before, get_pre_images(change_log).select(*keys), keys, "left_anti"
    )
    return unchanged.unionByName(get_post_images(change_log))


def revert_changes(
    after: DataFrame, change_log: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Roll back ``change_log`` from ``after`` and return the previous snapshot."""
    unchanged = null_safe_join(
        after, get_post_images(change_log).select(*keys), keys, "left_anti"
    )
    return unchanged.unionByName(get_pre_images(change_log))


def net_changes(
    change_logs: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Collapse consecutive change logs, ordered by ``version_col``, into one log of net changes."""
    sort_key = struct(version_col, is_new_image())
    first_changes = top_n_per_key(change_logs, keys, [sort_key.asc()], 1, "_rank").drop(
        "_rank", version_col
    )
    last_changes = top_n_per_key(change_logs, keys, [sort_key.desc()], 1, "_rank").drop(
        "_rank", version_col
    )
    return build_change_log(
        get_pre_images(first_changes), get_post_images(last_changes), keys
    )
