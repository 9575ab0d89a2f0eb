"""Serving layer: SQL views over the gold folders, and the checks to run after publishing them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct
from pyspark.sql.types import StructType

from tillhouse.incremental.tables import STAR_SCHEMA_TABLES, MergedTable
from tillhouse.operators.frames import union_all
from tillhouse.plans.gold import STAR_KEYS
from tillhouse.sources.lake import Lake, create_schema

SERVING_SCHEMA = "gold"
PREVIEW_ROWS = 10


def sql_path_reference(lake: Lake, table: str) -> str:
    """Return a path-based table reference for use in a FROM clause."""
    escaped_path = lake.folder(table).replace("`", "``")
    return f"{lake.table_format}.`{escaped_path}`"


def replace_views(lake: Lake, schema: str, view_queries: dict[str, str]) -> None:
    """Create or replace a view for each named query, creating the schema if it does not exist."""
    create_schema(lake.spark, schema, lake.control_path(f"views/{schema}"))
    for name, query in view_queries.items():
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {schema}.{name} WITH SCHEMA EVOLUTION AS {query}"
        )


def publish_views(
    lake: Lake, schema: str = SERVING_SCHEMA, source_spelling: bool = False
) -> None:
    """Publish the five gold tables as views. No data is copied, so the views reflect every refresh.

    The columns are the same for full and incremental loads. With ``source_spelling`` they follow
    the source files' naming convention, e.g. OrderID, SalesAmount.
    """

    def build_query(table: MergedTable) -> str:
        columns = StructType.fromDDL(table.schema).names
        if source_spelling:
            columns = [
                f"{column} AS {_to_source_column_name(column)}" for column in columns
            ]
        return (
            f"SELECT {', '.join(columns)} FROM {sql_path_reference(lake, table.name)}"
        )

    replace_views(
        lake,
        schema,
        {
            table.name.removeprefix("gold."): build_query(table)
            for table in STAR_SCHEMA_TABLES
        },
    )


def _to_source_column_name(column: str) -> str:
    return "".join("ID" if word == "id" else word.title() for word in column.split("_"))


def describe_views(spark: SparkSession, schema: str = SERVING_SCHEMA) -> DataFrame:
    """Return the position, data type and non-null count of each view column, along with the view's row count."""

    def describe_view(name: str) -> DataFrame:
        view_df = spark.sql(f"SELECT * FROM {schema}.{name}")
        stack_args = ", ".join(
            f"'{column}', {position}, '{data_type}', count(`{column}`)"
            for position, (column, data_type) in enumerate(view_df.dtypes, start=1)
        )
        return view_df.selectExpr(
            f"'{name}' AS view_name",
            "count(*) AS view_rows",
            f"stack({len(view_df.columns)}, {stack_args}) AS (column_name, column_position, data_type, filled_rows)",
        )

    profile_df = union_all(describe_view(name) for name in STAR_KEYS)
    return profile_df.select(
        "view_name",
        "column_name",
        "column_position",
        "data_type",
        "view_rows",
        "filled_rows",
    )


def preview_views(
    spark: SparkSession, schema: str = SERVING_SCHEMA, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return each view's first ``limit`` rows by key as JSON, along with the fact table's row count.

    Acts as a smoke test: it fails if a view is missing or its folder cannot be read.
    """

    def preview_view(name: str, key: str) -> DataFrame:
        top_rows_df = spark.sql(
            f"SELECT {key} IS NULL AS unkeyed, {key} AS row_key, to_json(struct(*)) AS row_json"
            f" FROM (SELECT * FROM {schema}.{name} ORDER BY {key} NULLS LAST LIMIT {limit:d})"
        )
        ranked_df = top_rows_df.select(
            posexplode(sort_array(collect_list(struct("*"))))
        )
        return ranked_df.selectExpr(
            f"'{name}' AS view_name",
            "pos + 1 AS preview_rank",
            "string(col.row_key) AS row_key",
            "col.row_json",
        )

    fact_count = spark.sql(f"SELECT count(*) FROM {schema}.fact_sales").scalar()
    return union_all(
        preview_view(name, key) for name, key in STAR_KEYS.items()
    ).withColumn("fact_rows", fact_count)
