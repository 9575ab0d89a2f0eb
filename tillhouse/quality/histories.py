"""Checks on SCD Type 2 dimensions. In a join, gaps leave sales unmatched and overlaps duplicate them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnotnull, isnull, zeroifnull

from tillhouse.operators.ordered import OrderedGroups, next_row, running_count
from tillhouse.operators.skew import KeySample


def audit_history(history: DataFrame, id_column: str) -> DataFrame:
    """Return a one-row summary of an SCD Type 2 table's size and integrity violations.

    ``gaps`` and ``overlaps`` count the versions that end before or after the next one starts. A version is
    ``wrongly_flagged`` if it is current but not its member's latest, or the latest but not current. ``closed_last``
    counts latest versions with an ``effective_end``, after which the member's sales would match no version.
    """
    periods = history.select(
        id_column, "effective_start", "effective_end", "is_current"
    )
    member_groups = OrderedGroups([id_column], periods.columns[1:], KeySample(periods))
    versions = member_groups.scan(
        periods, number=running_count(), following=next_row("effective_start")
    )
    has_gap = "effective_end < following.effective_start"
    has_overlap = "following IS NOT NULL AND coalesce(effective_end > following.effective_start, true)"
    metrics = versions.agg(
        count_if(isnull("following")).alias("members"),
        count("*").alias("versions"),
        zeroifnull(F.max("number")).alias("most_versions"),
        count_if(expr(has_gap)).alias("gaps"),
        count_if(expr(has_overlap)).alias("overlaps"),
        count_if(expr("NOT (is_current <=> (following IS NULL))")).alias(
            "wrongly_flagged"
        ),
        count_if(isnull("following") & isnotnull("effective_end")).alias("closed_last"),
    )
    return metrics.withColumn(
        "passed", expr("gaps + `overlaps` + wrongly_flagged + closed_last = 0")
    )
