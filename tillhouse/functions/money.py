"""Monetary expressions. Fixed-precision decimals keep values exact and schemas stable across runs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

PRICE_TYPE = "decimal(12,2)"
AMOUNT_TYPE = "decimal(23,2)"
TOTAL_TYPE = "decimal(38,2)"


def to_price(number: Column) -> Column:
    """Cast a float to a decimal price, rounding half away from zero; return null if non-finite or on overflow."""
    return number.try_cast(PRICE_TYPE)


def line_amount(quantity: Column, unit_price: Column) -> Column:
    return (quantity * unit_price).cast(AMOUNT_TYPE)


def total(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount))


def zero_if_null(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)
