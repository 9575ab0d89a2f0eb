"""Contiguous date ranges. Parseable years have four digits, so a calendar never exceeds 3.7 million rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, sequence, struct, to_date


def get_date_range(df: DataFrame, time_col: str) -> DataFrame:
    """Return one row with the ``first_day`` and ``last_day`` of ``time_col``; both are null if it has no values."""
    return df.agg(
        to_date(F.min(time_col)).alias("first_day"),
        to_date(F.max(time_col)).alias("last_day"),
    )


def explode_date_range() -> Column:
    """Generate one row per date from ``first_day`` to ``last_day``, inclusive."""
    return explode(sequence("first_day", "last_day"))


def with_date_range(df: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Add the date dimension's ``first_day`` and ``last_day`` to every row."""
    date_range = (
        get_date_range(dim_date, "full_date")
        .select(struct("first_day", "last_day"))
        .scalar()
    )
    return df.withColumn("_span", date_range).select(*df.columns, "_span.*")
