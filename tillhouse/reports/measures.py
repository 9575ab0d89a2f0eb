"""Aggregate expressions over silver orders, shared by several reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tillhouse.functions.money import total


def order_count() -> Column:
    return count("*").alias("orders")


def units_sold() -> Column:
    return F.sum("quantity").alias("units")


def sales_amount() -> Column:
    return total("order_amount").alias("sales_amount")


def sum_measures(*measures: str) -> list[Column]:
    """Sum measures to a coarser grain, keeping their column names."""
    return [F.sum(measure).alias(measure) for measure in measures]


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles to avoid decimal rounding. Return null if ``divisor`` is 0."""
    numerator, denominator = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (dividend, divisor)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
