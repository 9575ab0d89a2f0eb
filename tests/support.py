"""Helpers for building small test inputs and comparing results."""

import itertools
import json
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.entities import CUSTOMERS, ORDERS, PRODUCTS, STORES, Entity
from tillhouse.plain_sql import render_sql
from tillhouse.plans.drills import PlannedStop

# All names and addresses in the tests are synthetic.
_DEFAULT_VALUES = {
    ORDERS: (
        1,
        1,
        1,
        1,
        "2026-01-10 12:00:00",
        "1",
        "10.00",
        "Pending",
        "2026-01-10 12:00:00",
    ),
    CUSTOMERS: (
        1,
        "Ann",
        "ann@mail.example",
        "Oldtown",
        "North",
        "2025-01-01",
        "2025-01-01",
    ),
    PRODUCTS: (1, "Lamp", "Home", "Light", 10.0, 1, "2025-01-01"),
    STORES: (1, "Depot", "Oldtown", "North", "West"),
}
_TYPE_ALIASES = {"varchar": "string"} | dict.fromkeys(
    ("int", "integer", "hugeint"), "bigint"
)


def parse_utc_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp without an offset into a naive UTC datetime, as returned by ``rows_of``."""
    return datetime.fromisoformat(text)


def make_bronze_record(entity: Entity, **overrides) -> dict:
    """Build a bronze record, using defaults for unspecified columns."""
    defaults = dict(zip(entity.columns, _DEFAULT_VALUES[entity], strict=True))
    return (
        defaults
        | {
            "source_file": "first.csv",
            "ingest_timestamp": datetime(2026, 2, 1, tzinfo=UTC),
        }
        | overrides
    )


def create_df(spark: SparkSession, rows: Iterable[Iterable], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema. Naive timestamps are treated as UTC."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def feed(spark: SparkSession, entity: Entity, *rows: dict) -> DataFrame:
    return create_df(
        spark,
        [make_bronze_record(entity, **row).values() for row in rows],
        entity.bronze_schema,
    )


def render_source_file(entity: Entity, *rows: dict) -> str:
    """Render rows as CSV or JSON source file content, using defaults for unspecified columns."""
    records = [
        [make_bronze_record(entity, **row)[column] for column in entity.columns]
        for row in rows
    ]
    if entity.is_csv:
        return "\n".join(
            [
                make_csv_header(entity),
                *[",".join(map(str, values)) for values in records],
            ]
        )
    return json.dumps(
        [
            dict(zip(make_csv_header(entity).split(","), values, strict=True))
            for values in records
        ]
    )


def make_minimal_source() -> dict[str, str]:
    """Return source file contents by path for one customer, one product, one store and two orders."""
    return {
        "customers/customers_1.csv": render_source_file(CUSTOMERS, {}),
        "products/products.json": render_source_file(PRODUCTS, {}),
        "stores/stores.csv": render_source_file(STORES, {}),
        "orders/orders_1.csv": render_source_file(
            ORDERS, {"order_id": 1}, {"order_id": 2, "quantity": "3"}
        ),
    }


def write_files(folder: Path, files: Mapping[str, bytes | str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def read_files(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return each file's modification time, for checking that a folder is unchanged."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def make_csv_header(entity: Entity) -> str:
    return ",".join(field.source_name for field in entity.fields)


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting ``columns``. Timestamps are naive UTC."""
    table = (frame.select(*columns) if columns else frame).toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sort_rows(map(_strip_timezone, row) for row in rows)


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def get_max_partition_fraction(frame: DataFrame) -> float:
    """Return the fraction of rows in the DataFrame's largest partition."""
    partition_sizes = Counter(
        frame.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the application so far."""
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()


def patch_to_fail_once(target_class: type, method_name: str) -> AbstractContextManager:
    """Return a context manager that patches a method to raise ``PlannedStop`` on its first call only."""
    original = getattr(target_class, method_name)
    call_counter = itertools.count()

    def fail_once(*args):
        if next(call_counter) == 0:
            raise PlannedStop(f"stopped in {method_name}")
        return original(*args)

    return patch.object(target_class, method_name, fail_once)


def run_sql(export_dir: Path, statement: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table_path in export_dir.glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection.sql(statement)


def assert_matches_sql(frame: DataFrame, export_dir: Path, query_name: str) -> None:
    sql_result = run_sql(export_dir, render_sql(query_name))
    assert frame.columns == sql_result.columns
    assert [_normalize_type(data_type) for _, data_type in frame.dtypes] == [
        _normalize_type(str(data_type)) for data_type in sql_result.types
    ]
    actual = rows_of(frame)
    expected = sort_rows(sql_result.fetchall())
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            ]
            assert list(actual_row) == approx_row
    assert len(actual) == len(expected)


def _normalize_type(data_type: str) -> str:
    """Map a Spark or DuckDB type to a common name. The engines use different integer widths for counts and sums."""
    return _TYPE_ALIASES.get(data_type.lower(), data_type.lower())


def get_query_plan(frame: DataFrame, capsys) -> str:
    frame.explain("formatted")
    return capsys.readouterr().out
