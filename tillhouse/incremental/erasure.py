"""Erasure of personal data (PII) for long-inactive customers.

No rows are deleted and no keys change, so every sale still references its customer version. PII is erased from every
copy of a customer table in the lake: the table itself, its change log, its snapshots and its retired versions. Raw
files and the quarantine are left untouched, so erasure must be rerun after a full refresh.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    to_json,
)

from tillhouse.entities import CUSTOMERS
from tillhouse.functions.values import read_time
from tillhouse.incremental.batch import MergeBatch, merge_batch
from tillhouse.incremental.tables import (
    BRONZE,
    DIM_CUSTOMER,
    SILVER_DIMENSION_TABLES,
    MergedTable,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import salted_join
from tillhouse.plans.dimensions import customer_dimension
from tillhouse.plans.silver import current_customers
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import EXTRA_VALUES_COLUMN
from tillhouse.sources.lake import Lake, get_partition_column
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import Location, TempFolder

# Unexpected source columns may contain PII, so their values are erased too.
PERSONAL_COLUMNS = ("customer_name", "email", "city", EXTRA_VALUES_COLUMN)
_SNAPSHOT_TABLE = "snapshots.dim_customer"


def erase_dormant_customers(lake: Lake, cutoff: datetime) -> DataFrame:
    """Erase the name, email and city of customers with no activity at or after ``cutoff``.

    Returns each ``customer_id`` with ``last_active`` and an ``erased`` flag. Null ids are treated as one customer.
    Silver and gold end up matching a rebuild from the erased bronze rows. A rerun writes nothing, unless it has an
    interrupted run to complete. Supports lakes maintained by either full refreshes or incremental merges.
    """
    # Opening a batch recovers any interrupted merge and blocks new merges during the erasure.
    with merge_batch(lake) as batch:
        tables = (BRONZE[CUSTOMERS], SILVER_DIMENSION_TABLES[CUSTOMERS], DIM_CUSTOMER)
        history_schemas = {_SNAPSHOT_TABLE: DIM_CUSTOMER.schema} | {
            table.log_name: table.schema for table in tables
        }
        schemas = history_schemas | {table.name: table.schema for table in tables}
        for name in schemas:
            _InPlaceOverwrite(lake, lake.folder(name)).finish()
            _InPlaceOverwrite(lake, lake.editions_folder(name)).finish()
            _invalidate_table_metadata(lake, name)
        customers = materialize(_get_customer_activity(lake, cutoff))
        dormant = customers.filter("erased").select("customer_id")
        _erase_table(lake, BRONZE[CUSTOMERS].name, dormant, _nullify_personal_columns)
        erased_bronze = _filter_by_customers(lake.read(BRONZE[CUSTOMERS].name), dormant)
        run_concurrently(
            lake.spark,
            lambda: _erase_derived(
                batch,
                SILVER_DIMENSION_TABLES[CUSTOMERS],
                dormant,
                current_customers(erased_bronze),
            ),
            lambda: _erase_derived(
                batch, DIM_CUSTOMER, dormant, customer_dimension(erased_bronze)
            ),
            *[
                partial(_erase_table, lake, name, dormant, _nullify_personal_columns)
                for name in history_schemas
            ],
            *[
                partial(_erase_retired_versions, lake, name, schema, dormant)
                for name, schema in schemas.items()
            ],
        )
    return customers


def _get_customer_activity(lake: Lake, cutoff: datetime) -> DataFrame:
    last_modified = greatest(read_time("signup_date"), read_time("updated_date")).alias(
        "active"
    )
    profile_activity = lake.read("bronze.customers").select(
        "customer_id", last_modified, lit(True).alias("is_known")
    )
    order_activity = (
        lake.read("silver.orders")
        .selectExpr("customer_id", "order_date AS active")
        .dropna()
    )
    latest_activity = (
        union_all([profile_activity, order_activity])
        .groupBy("customer_id")
        .agg(F.max("active").alias("last_active"), F.max("is_known").alias("is_known"))
    )
    erased = coalesce(col("last_active") < cutoff, lit(True)).alias("erased")
    return latest_activity.filter("is_known").select(
        "customer_id", "last_active", erased
    )


def _erase_derived(
    batch: MergeBatch, table: MergedTable, dormant: DataFrame, rebuilt: DataFrame
) -> None:
    """Replace the dormant customers' rows in a derived table with ``rebuilt``.

    Nulling the columns is not enough: names act as tiebreakers, so erasing them can change which record is selected.
    """

    def match_partition_layout(stored: DataFrame) -> DataFrame:
        if table.partition_column in stored.columns:
            return rebuilt.withColumn(
                table.partition_column, expr(batch.partition_sql(table))
            )
        return rebuilt

    _erase_table(batch.lake, table.name, dormant, match_partition_layout)


def _erase_table(
    lake: Lake, table: str, dormant: DataFrame, erased: Callable[[DataFrame], DataFrame]
) -> None:
    """Replace the dormant customers' rows with ``erased(rows)``, skipping the write if nothing would change."""
    if not any(Location(lake.spark, lake.folder(table)).names()):
        return
    stored = lake.read(table)
    before = _filter_by_customers(stored, dormant)
    after = union_all([stored.filter("false"), erased(before)])
    if not _serialize_rows(after).exceptAll(_serialize_rows(before)).isEmpty():
        _InPlaceOverwrite(lake, lake.folder(table)).run(
            _filter_by_customers(stored, dormant, "left_anti").union(after)
        )
        lake.register(table, stored)


def _erase_retired_versions(
    lake: Lake, table: str, schema: str, dormant: DataFrame
) -> None:
    """Consolidate retired table versions into one folder with PII erased, dropping staging data from aborted writes."""
    folder = lake.editions_folder(table)
    if not (names := list(Location(lake.spark, folder).names())):
        return
    version_paths = [
        f"{folder}/{name}" for name in names if not name.startswith("staged-")
    ]
    rows = lake.spark.read.schema(schema).parquet(
        *version_paths, recursiveFileLookup=True
    )
    if (
        len(version_paths) < len(names)
        or not _filter_by_customers(rows, dormant)
        .filter(_has_personal_data(rows))
        .isEmpty()
    ):
        _InPlaceOverwrite(lake, folder).run(
            _filter_by_customers(rows, dormant, "left_anti").union(
                _nullify_personal_columns(_filter_by_customers(rows, dormant))
            )
        )


def _filter_by_customers(
    rows: DataFrame, customers: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return salted_join(rows, customers, ["customer_id"], how, nulls_match=True)


def _nullify_personal_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: lit(None).cast(dtype)
            for name, dtype in rows.dtypes
            if name in PERSONAL_COLUMNS
        }
    )


def _has_personal_data(rows: DataFrame) -> Column:
    return greatest(
        *[isnotnull(name) for name in rows.columns if name in PERSONAL_COLUMNS]
    )


def _serialize_rows(rows: DataFrame) -> DataFrame:
    """Serialize rows to JSON for comparison, since Spark cannot compare map columns."""
    return rows.select(to_json(struct("*")))


def _invalidate_table_metadata(lake: Lake, table: str) -> None:
    """Drop the table's catalog entry, which may be stale because logs and snapshots add partition folders directly."""
    if any(Location(lake.spark, lake.folder(table)).names()):
        lake.unregister(table)


class _InPlaceOverwrite:
    """Overwrites a folder in place, since keeping its old files as a retired version would retain the PII.

    The new rows are staged and journaled first, so an interrupted overwrite can be recovered without data loss.
    """

    def __init__(self, lake: Lake, folder: str):
        self._lake = lake
        self._folder = folder
        self._control = lake.control_path("erasure")
        name = folder.removeprefix(f"{lake.root}/").replace("/", ".")
        self._record = Location(lake.spark, f"{self._control}/{name}.json")

    def run(self, rows: DataFrame) -> None:
        spark = self._lake.spark
        staging = TempFolder(spark, self._control, "rows")
        rows.write.parquet(staging.qualified)
        self._record.write_json(
            {
                "rows": staging.qualified,
                "column": get_partition_column(spark, self._folder),
            }
        )
        self.finish()
        staging.discard()

    def finish(self) -> None:
        if pending := self._record.read_json():
            writer = self._lake.spark.read.parquet(pending["rows"]).write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self._folder, "overwrite", pending["column"])
            self._record.write_json(None)
