"""Data quality checks on CSV files before ingestion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrays_overlap,
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    size,
    sort_array,
    when,
)

from tillhouse.entities import Entity
from tillhouse.functions.csv_line import parse_header_names
from tillhouse.functions.values import read_bigint, read_double, read_int, read_time
from tillhouse.sources.csv_files import expected_header, scan_csv_folder
from tillhouse.sources.files import list_entity_files, with_header
from tillhouse.sources.scratch import materialize

# Ordered from narrowest to widest; a value that matches none of these types falls back to string.
_TYPE_PARSERS = {
    "int": read_int,
    "bigint": read_bigint,
    "double": read_double,
    "timestamp": read_time,
}
# The value types that each column type can hold.
_COMPATIBLE_TYPES = {
    "int": ["int"],
    "bigint": ["int", "bigint"],
    "double": ["int", "bigint", "double"],
    "timestamp": ["timestamp"],
}


def check_headers(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Compare each file's header with the expected one, without reading the rest of the file.

    ``verdict`` is 'empty', 'ok', 'reordered', 'no_header' or 'changed_columns'.
    """
    files = with_header(list_entity_files(spark, folder, entity), folder)
    files = files.withColumn(
        "names", coalesce(parse_header_names(col("header")), array())
    )
    expected = expected_header(entity)
    missing_columns = F.filter(
        lit([field.source_name for field in entity.fields]),
        lambda name: ~array_contains("names", lower(name)),
    )
    verdict = (
        when(isnull("header"), "empty")
        .when(col("names") == expected, "ok")
        .when(sort_array("names") == sort_array(expected), "reordered")
        .when(~arrays_overlap("names", expected), "no_header")
        .otherwise("changed_columns")
    )
    return files.select(
        "file_path",
        lit(entity.name).alias("entity"),
        verdict.alias("verdict"),
        size("names").alias("header_fields"),
        array_join(missing_columns, ",").alias("missing_columns"),
        size(F.filter("names", lambda name: ~array_contains(expected, name))).alias(
            "unexpected_fields"
        ),
    )


def infer_types(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Infer the narrowest type that fits every value of a column, per accepted file and across all of them.

    A single incompatible value changes the type, so this shows which files widen a column to string.
    """
    scan = scan_csv_folder(spark, folder, entity, typed=False)
    source_names = {field.column: field.source_name for field in entity.fields}
    records = scan.rows.withColumnsRenamed(source_names | {"source_file": "file_path"})
    # Add an all-null record per file so that files without values still appear in the result.
    records = records.unionByName(
        scan.files.filter("accepted").select("file_path"), allowMissingColumns=True
    )
    values = records.unpivot(
        "file_path", list(source_names.values()), "column_name", "value"
    )
    values = values.withColumn(
        "value_type", when(isnotnull("value"), _narrowest_type("value"))
    )
    type_checks = [
        bool_and(col("value_type").isin(types)).alias(name)
        for name, types in _COMPATIBLE_TYPES.items()
    ]
    non_null_count = count("value").alias("filled_values")
    per_file = materialize(
        values.groupBy("file_path", "column_name").agg(non_null_count, *type_checks)
    )
    per_entity = per_file.groupBy("column_name").agg(
        *[bool_and(name).alias(name) for name in _TYPE_PARSERS]
    )
    # Safe to broadcast: there is only one row per entity column.
    entity_types = broadcast(
        per_entity.select("column_name", _first_compatible_type().alias("entity_type"))
    )
    return per_file.join(entity_types, "column_name").select(
        "file_path",
        "column_name",
        lit(entity.name).alias("entity"),
        "filled_values",
        _first_compatible_type().alias("file_type"),
        "entity_type",
    )


def _narrowest_type(column: str) -> Column:
    candidates = [
        when(parse(column).isNotNull(), data_type)
        for data_type, parse in _TYPE_PARSERS.items()
    ]
    return coalesce(*candidates, lit("string"))


def _first_compatible_type() -> Column:
    return coalesce(
        *[when(col(data_type), data_type) for data_type in _TYPE_PARSERS], lit("string")
    )
