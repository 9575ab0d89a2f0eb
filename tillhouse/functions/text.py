"""String normalization. Trimming removes only leading and trailing spaces (U+0020), not tabs or inner spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import initcap, lower, trim


def trimmed(text: Column | str) -> Column:
    return trim(text)


def lower_cased(text: Column | str) -> Column:
    return lower(trim(text))


def title_cased(text: Column | str) -> Column:
    """Trim and convert to title case. Only spaces delimit words, so "ann O'NEIL" becomes "Ann O'neil"."""
    return initcap(trim(text))
