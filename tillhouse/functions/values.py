"""Strict parsing of numbers and timestamps from strings.

Spark's casts are too permissive for source data (they accept '2026', '1e3' and zone offsets), so the format
is validated first. Leading and trailing spaces are allowed; unparseable values become null instead of raising.
"""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

from tillhouse.functions.money import PRICE_TYPE

INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?\d+(?:\.\d+)?\z"
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"


def _read(text: Column | str, pattern: str, data_type: str) -> Column:
    trimmed = trim(text)
    return when(trimmed.rlike(pattern), trimmed.try_cast(data_type))


def read_int(text: Column | str) -> Column:
    return _read(text, INTEGER_PATTERN, "int")


def read_bigint(text: Column | str) -> Column:
    return _read(text, INTEGER_PATTERN, "bigint")


def read_double(text: Column | str) -> Column:
    return _read(text, DECIMAL_PATTERN, "double")


def read_price(text: Column | str) -> Column:
    """Parse a plain decimal string as a price, rounding half away from zero to two decimal places."""
    return _read(text, DECIMAL_PATTERN, PRICE_TYPE)


def read_time(text: Column | str) -> Column:
    """Parse a valid timestamp formatted as ``yyyy-MM-dd``, optionally followed by a space or 'T' and ``HH:mm:ss``."""
    return _read(text, TIMESTAMP_PATTERN, "timestamp")
