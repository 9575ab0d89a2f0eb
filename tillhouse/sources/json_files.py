"""Read an entity's JSON files, each of which contains a single array of objects.

Any other file, such as one that is truncated or has trailing content, is rejected entirely. Small
files are parsed whole; large files are split into chunks that are parsed by separate tasks.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    is_valid_utf8,
    lit,
    ltrim,
    regexp_replace,
    struct,
    substr,
    when,
)

from tillhouse.entities import Entity, Field
from tillhouse.functions.values import read_bigint
from tillhouse.sources.files import list_entity_files
from tillhouse.sources.json_pieces import read_json_chunks
from tillhouse.sources.raw_scan import (
    RawScanResult,
    build_quarantine_entries,
    read_text,
)
from tillhouse.sources.scratch import materialize

CHUNK_BYTES_SETTING = "spark.tillhouse.jsonPieceBytes"
DEFAULT_CHUNK_BYTES = 8 << 20

# Accept only standard JSON, and raise the parser limits so large values aren't reported as malformed.
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    "maxStringLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
}
# Randomized so that file contents cannot collide with or spoof the sentinel.
_SENTINEL = f"m{uuid.uuid4().hex[-15:]}"
_NUMBER_PREFIX_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\-0-9]++)*+)'
_NUMBER_PATTERN = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)


def read_documents(
    spark: SparkSession, folder: str, entity: Entity, **options
) -> DataFrame:
    """Read each of the entity's files as one row of ``file_path``, ``size_bytes`` and ``value``."""
    return read_text(spark, folder, entity, wholetext=True, **options)


def scan_json_folder(spark: SparkSession, folder: str, entity: Entity) -> RawScanResult:
    """Read all of an entity's files under a raw or source folder."""
    return scan_json(
        list_entity_files(spark, folder, entity),
        read_documents(spark, folder, entity),
        folder,
        entity,
    )


def scan_json(
    files: DataFrame,
    documents: DataFrame,
    folder: str,
    entity: Entity,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> RawScanResult:
    """Parse ``files``, reading the small ones from ``documents``. ``keep`` materializes intermediate results."""
    chunk_bytes = int(
        files.sparkSession.conf.get(CHUNK_BYTES_SETTING, str(DEFAULT_CHUNK_BYTES))
    )
    is_large = col("size_bytes") > chunk_bytes
    files = keep(files.select("file_path", "size_bytes"))
    parsed = keep(
        _parse_records(documents.filter(~is_large).select("file_path", "value"), entity)
    )
    if not files.filter(is_large).isEmpty():
        parsed_chunks = keep(
            _parse_records(
                read_json_chunks(files.filter(is_large), folder, chunk_bytes), entity
            )
        )
        parsed = parsed.unionByName(_drop_malformed_files(parsed_chunks, keep))

    accepted = parsed.filter("accepted").select("file_path", "accepted").distinct()
    file_statuses = (
        files.select("file_path")
        .join(accepted, "file_path", "left")
        .fillna({"accepted": False})
    )
    return RawScanResult(
        files=file_statuses,
        rows=parsed.filter("position IS NOT NULL").select(
            "record.*", col("file_path").alias("source_file")
        ),
        refused=build_quarantine_entries(
            file_statuses.filter("NOT accepted"), entity, lit("bad_json")
        ),
    )


def _parse_records(documents: DataFrame, entity: Entity) -> DataFrame:
    """Return each ``record`` and its ``position``. An empty or rejected document yields one null-position row."""
    parsed = documents.withColumn(
        "value", when(is_valid_utf8("value"), _parse_document(col("value"), entity))
    )
    records_sql = f"get(value.{_SENTINEL}, 0)"
    sentinel_sql = f"get(get(value.{_SENTINEL}, 1), 0).{_SENTINEL}"
    is_array_of_objects = f"{sentinel_sql} AND value.fault IS NULL AND forall({records_sql}, r -> r IS NOT NULL)"
    exploded = parsed.withColumn(
        "accepted", expr(f"coalesce({is_array_of_objects}, false)")
    ).selectExpr(
        "* EXCEPT (value)",
        f"posexplode_outer(if(accepted, {records_sql}, NULL)) AS (position, record)",
    )
    return exploded.withColumn(
        "record",
        struct(*[_cast_field(col("record"), field) for field in entity.fields]),
    )


def _drop_malformed_files(
    parsed: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Drop all chunks of a file if any chunk is malformed, or if it has multiple chunks and one is empty.

    The join key includes the chunk so that a file's records are not all shuffled to a single task.
    """
    chunks = parsed.filter("coalesce(position, 0) = 0")
    is_malformed = (
        "bool_or(NOT accepted) OR (count(*) > 1 AND bool_or(position IS NULL))"
    )
    malformed_files = (
        chunks.groupBy("file_path")
        .agg(expr(is_malformed).alias("is_broken"))
        .filter("is_broken")
    )
    rejected_chunks = keep(
        chunks.select("file_path", "piece").join(
            malformed_files, "file_path", "left_semi"
        )
    )
    return parsed.join(rejected_chunks, ["file_path", "piece"], "left_anti").drop(
        "piece"
    )


def _parse_document(text: Column, entity: Entity) -> Column:
    """Parse the text as the first of two arrays, because ``from_json`` ignores trailing content.

    The second array contains the sentinel only if the text is exactly one JSON value. Fields are read as strings,
    so a type mismatch affects only that field. Numbers are first rewritten as sentinel-prefixed strings to
    preserve their original formatting.
    """
    tagged = regexp_replace(
        ltrim(text, lit("\N{BYTE ORDER MARK}")),
        _NUMBER_PREFIX_PATTERN + _NUMBER_PATTERN,
        f'$1"{_SENTINEL}$2"',
    )
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), tagged, lit(f',[{{"{_SENTINEL}":true}}]]}}')
    )
    fields_ddl = ", ".join(
        [
            *(f"{field.source_name}: string" for field in entity.fields),
            f"{_SENTINEL}: boolean",
        ]
    )
    return from_json(
        wrapped,
        f"{_SENTINEL} array<array<struct<{fields_ddl}>>>, fault string",
        _PARSER_OPTIONS,
    )


def _cast_field(record: Column, field: Field) -> Column:
    value = record[field.source_name]
    number = when(value.startswith(_SENTINEL), substr(value, lit(len(_SENTINEL) + 1)))
    if field.data_type == "string":
        return coalesce(
            number, regexp_replace(value, f'"{_SENTINEL}([^"]*)"', "$1")
        ).alias(field.column)
    return (
        read_bigint(number)
        if field.data_type == "bigint"
        else number.cast(field.data_type)
    ).alias(field.column)
