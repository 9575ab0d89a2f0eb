"""Data lake storage: a root folder with a subfolder per layer and table, with each table registered in the catalog."""

import re
import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillhouse.session import use_utc
from tillhouse.sources.scratch import SCHEMA_PREFIX, new_scratch_path
from tillhouse.sources.storage import Location, TempFolder, get_schema_location

TABLE_FORMAT_SETTING = "spark.tillhouse.tableFormat"
_PLAIN_FILE_FORMATS = ("parquet", "orc")
_IDENTIFIER_PATTERN = r"[a-z][a-z0-9_]*"


def table_format(spark: SparkSession) -> str:
    """Return the session's configured table format, such as 'orc' or 'delta'. Defaults to Parquet."""
    return spark.conf.get(TABLE_FORMAT_SETTING, "parquet")


def read_table_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a table by path. Recursive file lookup omits the partition column."""
    return spark.read.load(folder, table_format(spark), recursiveFileLookup=True)


def partition_and_sort(
    rows: DataFrame,
    column: str,
    partition_sql: str,
    *sort_columns: str,
    in_place: DataFrame | None = None,
) -> DataFrame:
    """Add an integer partition column, rebalance on it to avoid small files, and sort within partitions.

    ``in_place`` holds additional rows that are already clustered by partition and so skip the shuffle.
    """
    partitioned = rows.withColumn(column, expr(partition_sql)).hint("rebalance", column)
    if in_place is not None:
        partitioned = partitioned.unionByName(
            in_place.withColumn(column, expr(partition_sql))
        )
    return partitioned.sortWithinPartitions(column, *sort_columns)


class Lake:
    """A data lake whose tables are addressed as ``'layer.table'``.

    ``'silver.orders'`` is stored in ``<root>/silver/orders`` and registered as the external table
    ``<name>_silver.orders``. Lakes that share a catalog need different names.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "lake"):
        if not re.fullmatch(_IDENTIFIER_PATTERN, name):
            raise ValueError(f"not a valid lake name: {name!r}")
        self.spark = use_utc(spark)
        self.root = Location(spark, root).qualified
        self.name = name
        self.table_format = table_format(spark)
        self._own_schemas: set[str] = set()

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the application's scratch space."""
        return cls(
            spark, new_scratch_path(spark), f"{SCHEMA_PREFIX}{uuid.uuid4().hex[:12]}"
        )

    @property
    def raw_folder(self) -> str:
        return f"{self.root}/raw"

    def control_path(self, name: str) -> str:
        """Return the path where a job stores its progress."""
        return f"{self.root}/_control/{name}"

    def folder(self, table: str) -> str:
        return "/".join([self.root, *_split_table_name(table)])

    def editions_folder(self, table: str) -> str:
        """Return the folder that holds a table's staged data and archived versions."""
        return "/".join([self.root, "_editions", *_split_table_name(table)])

    def partition_folder(self, table: str, column: str, value: int | None) -> str:
        return f"{self.folder(table)}/{format_partition_name(column, value)}"

    def catalog_name(self, table: str) -> str:
        """Return the table's schema-qualified name, creating the schema if needed."""
        layer, name = _split_table_name(table)
        schema = f"{self.name}_{layer}"
        if schema not in self._own_schemas:
            self._claim_schema(schema, f"{self.root}/{layer}")
        return f"{schema}.{name}"

    def read(self, table: str) -> DataFrame:
        """Read a table by name, first registering its folder if it is not in the catalog."""
        if not self.spark.catalog.tableExists(f"{self.name}_{table}"):
            folder = Location(self.spark, self.folder(table)).require_folder()
            self.register(
                table,
                self.spark.read.load(folder, self.table_format, mergeSchema="true"),
            )
        return self.spark.table(self.catalog_name(table))

    def register(self, table: str, template: DataFrame) -> None:
        """Create or replace a table's catalog entry, using the schema of ``template``."""
        self.unregister(table)
        if column := get_partition_column(self.spark, self.folder(table)):
            self.register_partitions(
                table, template.drop(column).schema.toNullable().toDDL(), column
            )
        else:
            name = self.catalog_name(table)
            schema = template.schema.toNullable()
            self.spark.catalog.createTable(
                name, self.folder(table), self.table_format, schema
            )

    def register_partitions(
        self, table: str, schema: str, partition_column: str
    ) -> None:
        """Register a partitioned table if needed, and sync its catalog partitions with storage."""
        name = self.catalog_name(table)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema}, {partition_column} int) USING {self.table_format}"
            f" PARTITIONED BY ({partition_column}) LOCATION {_quote_sql_string(self.folder(table))}"
        )
        if self.table_format in _PLAIN_FILE_FORMATS:
            self.spark.catalog.recoverPartitions(name)

    def unregister(self, table: str) -> None:
        """Drop a table from the catalog without deleting its data."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.catalog_name(table)}")

    def has_layout(self, table: str, partition_column: str | None) -> bool:
        """Return whether a table's folder is empty or partitioned by this column (``None`` means unpartitioned)."""
        folder = self.folder(table)
        is_empty = not any(Location(self.spark, folder).names())
        return is_empty or get_partition_column(self.spark, folder) == partition_column

    def require_layout(self, table: str, partition_column: str | None) -> None:
        """Raise if the table has a different partition layout, since writing to it would corrupt it."""
        if not self.has_layout(table, partition_column):
            raise ValueError(
                f"{table} in {self.root} was laid out by another kind of load"
            )

    def attach(self, table: str, path: str, schema: str) -> None:
        """Register external Parquet data as a lake table without copying it."""
        external_path = Location(self.spark, path).qualified
        self.spark.catalog.createTable(
            self.catalog_name(table),
            external_path,
            "parquet",
            StructType.fromDDL(schema),
        )

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_column: str | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return the stored table. ``rows`` may read the table itself.

        The table is modified only after the new data is fully written and ``verify`` passes without raising.
        Until then, and after any failure, readers see the old rows both by table name and by path.
        """
        name = self.catalog_name(table)
        if self.table_format not in _PLAIN_FILE_FORMATS:
            # Formats with a transaction log handle their own commits.
            if verify:
                verify(rows)
            writer = rows.write.options(path=self.folder(table), overwriteSchema="true")
            writer.saveAsTable(name, self.table_format, "overwrite", partition_column)
            return self.spark.table(name)
        with self.staging_folder(table) as staging:
            self.write_folder(staging.qualified, rows, partition_column)
            if verify:
                verify(
                    self.spark.read.load(
                        staging.qualified, self.table_format, rows.schema
                    )
                )
            self.swap_in(table, staging.qualified)
        self.register(table, rows)
        return self.spark.table(name)

    def staging_folder(self, table: str) -> TempFolder:
        return TempFolder(self.spark, self.editions_folder(table), "staged")

    def write_folder(
        self, folder: str, rows: DataFrame, partition_column: str | None, **options: str
    ) -> None:
        """Write ``rows`` to a new folder. Empty input still produces a file so that views can infer the schema."""
        rows.write.save(
            folder, self.table_format, partitionBy=partition_column, **options
        )
        if partition_column and not any(Location(self.spark, folder).names()):
            empty_df = rows.drop(partition_column).filter("false")
            empty_df.write.save(
                f"{folder}/{format_partition_name(partition_column, None)}",
                self.table_format,
            )

    def swap_in(
        self, table: str, staging_path: str, by_partition: bool = False
    ) -> None:
        """Swap a staging folder, or each of its partitions, into the table location using only renames.

        Replaced data is archived in the table's ``editions_folder`` rather than deleted.
        """
        archive_path = self._retired_folder(table)
        for suffix in (
            [f"/{name}" for name in Location(self.spark, staging_path).names()]
            if by_partition
            else [""]
        ):
            self._swap(
                staging_path + suffix,
                self.folder(table) + suffix,
                archive_path + suffix,
            )

    def replace_partition(
        self,
        table: str,
        column: str,
        value: int | None,
        rows: DataFrame,
        **options: str,
    ) -> DataFrame:
        """Overwrite one partition and return its stored rows. A failed write leaves the old rows intact."""
        self.require_parquet()
        folder = self.partition_folder(table, column, value)
        staging = self.staging_folder(table)
        try:
            rows.write.options(**options).parquet(staging.qualified)
            self._swap(
                staging.qualified,
                folder,
                f"{self._retired_folder(table)}/{format_partition_name(column, value)}",
            )
        except BaseException:
            staging.discard()
            raise
        return self.spark.read.schema(rows.schema).parquet(folder)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows without rewriting existing data. Columns missing from either side are null."""
        self.require_layout(table, None)
        existing = self.read(table)
        name = self.catalog_name(table)
        new_columns = [
            f"`{column}` {data_type}"
            for column, data_type in rows.dtypes
            if column not in existing.columns
        ]
        if new_columns:
            self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new_columns)})")
        existing.filter("false").unionByName(
            rows, allowMissingColumns=True
        ).write.insertInto(name)

    def require_parquet(self) -> None:
        """Raise unless tables are Parquet. Replacing partition folders would corrupt a format with a file manifest."""
        if self.table_format != "parquet":
            raise ValueError(
                f"merges, streams and snapshots need Parquet tables, not {self.table_format}"
            )

    def _retired_folder(self, table: str) -> str:
        return f"{self.editions_folder(table)}/retired-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"

    def _swap(self, staging_path: str, target_path: str, archive_path: str) -> None:
        if target_exists := Location(self.spark, target_path).exists():
            Location(self.spark, target_path).move_to(archive_path)
        try:
            Location(self.spark, staging_path).move_to(target_path)
        except BaseException:
            if target_exists:
                Location(self.spark, archive_path).move_to(target_path)
            raise

    def _claim_schema(self, schema: str, folder: str) -> None:
        create_schema(self.spark, schema, folder)
        location = get_schema_location(self.spark, schema)
        if location != folder:
            raise ValueError(
                f"schema {schema} belongs to {location}; give the lake at {self.root} another name"
            )
        self._own_schemas.add(schema)


def create_schema(spark: SparkSession, schema: str, folder: str) -> None:
    """Create a catalog schema at ``folder`` unless it exists."""
    if not re.fullmatch(_IDENTIFIER_PATTERN, schema):
        raise ValueError(f"not a valid schema name: {schema!r}")
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quote_sql_string(folder)}"
    )


def get_partition_column(spark: SparkSession, folder: str) -> str | None:
    """Return the column that a table's folder is partitioned by, if any."""
    return next(Location(spark, folder).names(), "").rpartition("=")[0] or None


def format_partition_name(column: str, value: int | None) -> str:
    """Return the Hive-style folder name that Spark uses for a partition."""
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _split_table_name(table: str) -> list[str]:
    if not re.fullmatch(
        rf"{_IDENTIFIER_PATTERN}\.{_IDENTIFIER_PATTERN}", table
    ) or table.startswith("raw."):
        raise ValueError(f"not a valid table name: {table!r}")
    return table.split(".")
