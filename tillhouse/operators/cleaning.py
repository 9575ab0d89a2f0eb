"""Declarative column standardisation."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, raise_error, when

CleaningRule = Callable[[Column], Column]


def is_unparseable(column: str, rule: CleaningRule) -> Column:
    """Return true where ``rule`` turns a non-null value of ``column`` into null."""
    value = col(column)
    return value.isNotNull() & rule(value).isNull()


def standardize(
    df: DataFrame, rules: Mapping[str, CleaningRule], strict: bool = False
) -> DataFrame:
    """Apply each cleaning rule to its column in a single projection.

    Unparseable values become null. With ``strict``, they fail the job with an error that includes the value.
    """

    def apply_rule(column: str, rule: CleaningRule) -> Column:
        value = rule(col(column))
        if not strict:
            return value
        message = format_string(f"unreadable {column}: '%s'", column)
        return when(is_unparseable(column, rule), raise_error(message)).otherwise(value)

    return df.withColumns(
        {column: apply_rule(column, rule) for column, rule in rules.items()}
    )
