"""Fault injection for recovery tests: interrupt a load to verify that it can resume from persisted state."""

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, count, count_distinct, lit, raise_error

from tillhouse.entities import ENTITIES
from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.plans.gold import STAR_KEYS
from tillhouse.sources.lake import Lake

LOADED_TABLES = (
    *(
        f"{layer}.{entity.name}"
        for layer in ("bronze", "silver")
        for entity in ENTITIES
    ),
    *(f"gold.{name}" for name in STAR_KEYS),
)
_AMOUNT_COLUMNS = {"silver.orders": "order_amount", "gold.fact_sales": "sales_amount"}
_INJECTED_FAILURE_MESSAGE = "a drill broke off this write"


class PlannedStop(Exception):
    """Raised to interrupt a load deliberately during a recovery test."""


class StoppingLake(Lake):
    """A ``Lake`` that raises ``PlannedStop`` just before writing the ``stop_before`` table."""

    def __init__(self, lake: Lake, stop_before: str):
        super().__init__(lake.spark, lake.root, lake.name)
        self._stop_before = stop_before

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_column: str | None = None,
        **options,
    ) -> DataFrame:
        self._stop_at(table)
        return super().replace(table, rows, partition_column, **options)

    def replace_partition(
        self, table: str, column: str, value: int | None, rows: DataFrame
    ) -> DataFrame:
        self._stop_at(table)
        return super().replace_partition(table, column, value, rows)

    def _stop_at(self, table: str) -> None:
        if table == self._stop_before:
            raise PlannedStop(f"stopped before writing {table}")


class FailingLake(Lake):
    """A ``Lake`` where each overwrite of a table in ``LOADED_TABLES`` fails once, is reported, and is retried."""

    def __init__(self, lake: Lake, on_failure: Callable[[str, Exception], None]):
        super().__init__(lake.spark, lake.root, lake.name)
        self._on_failure = on_failure

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_column: str | None = None,
        **options,
    ) -> DataFrame:
        if table in LOADED_TABLES:
            try:
                super().replace(
                    table, with_failing_partition(rows), partition_column, **options
                )
            except (PySparkException, Py4JJavaError) as exc:
                if _INJECTED_FAILURE_MESSAGE not in str(exc):
                    raise
                self._on_failure(table, exc)
        return super().replace(table, rows, partition_column, **options)


def with_failing_partition(rows: DataFrame) -> DataFrame:
    """Append a partition to ``rows`` whose task fails after the other tasks have started writing."""
    error_expr = raise_error(concat_ws(" ", lit(_INJECTED_FAILURE_MESSAGE), "id"))
    failing_df = rows.sparkSession.range(1, numPartitions=1).select(
        *[error_expr.cast(field.dataType) for field in rows.schema]
    )
    return rows.union(failing_df)


def get_served_totals(lake: Lake, table: str, view_schema: str) -> DataFrame:
    """Return the row count, distinct key count and amount that readers currently see for a loaded table.

    Gold tables are read through their views, and other tables by catalog name.
    """
    layer, name = table.split(".")
    rows = lake.spark.table(
        f"{view_schema}.{name}" if layer == "gold" else lake.catalog_name(table)
    )
    amount = (
        total(_AMOUNT_COLUMNS[table])
        if table in _AMOUNT_COLUMNS
        else lit(None).cast(TOTAL_TYPE)
    )
    return rows.agg(
        lit(layer).alias("layer"),
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct(rows.columns[0]).alias("distinct_keys"),
        amount.alias("amount"),
    )
