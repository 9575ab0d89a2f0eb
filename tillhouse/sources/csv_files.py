"""Read and validate an entity's CSV files.

Spark binds CSV columns by position, so reordered columns would be swapped silently.
This reader rejects an entire file unless its header lists the expected columns in order, and
quarantines lines with the wrong number of fields. Files are read as splittable text, so a large
file is split across tasks, and the loaded lines are never sorted or grouped by file.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    lit,
    map_filter,
    map_from_arrays,
    nullif,
    size,
    transform,
    when,
)

from tillhouse.entities import Entity, Field
from tillhouse.functions.csv_line import (
    count_fields,
    parse_header_names,
    is_blank,
    may_be_header,
    split_fields,
    unquoted,
    strip_carriage_return,
)
from tillhouse.functions.values import read_bigint
from tillhouse.operators.skew import salted_join
from tillhouse.sources.files import list_entity_files, with_header
from tillhouse.sources.raw_scan import (
    RawScanResult,
    filter_by_files,
    build_quarantine_entries,
    read_text,
)
from tillhouse.sources.scratch import materialize

EXTRA_VALUES_COLUMN = "extra_values"


def read_lines(
    spark: SparkSession, folder: str, entity: Entity, streaming: bool = False, **options
) -> DataFrame:
    """Read every line of the entity's files as ``file_path`` and ``raw_line``.

    The CR of a CRLF ending is retained, because stripping it from the last field is much cheaper.
    """
    text = read_text(spark, folder, entity, streaming, lineSep="\n", **options)
    return text.selectExpr("file_path", "value AS raw_line")


def expected_header(entity: Entity) -> Column:
    return lit([field.source_name.lower() for field in entity.fields])


def scan_csv_folder(
    spark: SparkSession, folder: str, entity: Entity, typed: bool = True
) -> RawScanResult:
    """Read all of an entity's files under a raw or source folder."""
    files = list_entity_files(spark, folder, entity)
    return scan_csv(files, read_lines(spark, folder, entity), folder, entity, typed)


def scan_csv(
    files: DataFrame,
    lines: DataFrame,
    folder: str,
    entity: Entity,
    typed: bool = True,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> RawScanResult:
    """Parse the ``lines`` of the given ``files``. Empty fields become null, and ids become bigints if ``typed``.

    The lines are scanned twice: once eagerly for the few malformed or header-like lines, and once for the rows.
    ``keep`` materializes the two small intermediate results.
    """
    is_valid_header = parse_header_names(col("header")).eqNullSafe(
        expected_header(entity)
    )
    headers = keep(
        with_header(files.select("file_path"), folder).withColumn(
            "accepted", is_valid_header
        )
    )
    line = col("raw_line")
    lines = filter_by_files(
        lines.filter(~is_blank(line)), headers.filter("NOT accepted"), "left_anti"
    )
    lines = lines.withColumn("field_count", count_fields(line))
    expected_field_count = len(entity.fields)
    is_well_formed = col("field_count") == expected_field_count
    is_data_line = is_well_formed & ~may_be_header(line, entity.fields[0].source_name)
    flagged_lines = keep(lines.filter(~is_data_line))

    # Only a file's first line is its header; later lines that look like it are data records.
    header_candidates = flagged_lines.filter(is_well_formed).select(
        "file_path", "raw_line"
    )
    header_like_records = header_candidates.exceptAll(
        headers.select("file_path", "header")
    )
    records = (
        lines.filter(is_data_line)
        .select(*header_like_records.columns)
        .union(header_like_records)
    )

    return _build_scan_result(
        entity,
        headers,
        _records_to_rows(records, entity, typed),
        flagged_lines.filter(~is_well_formed),
        lit(expected_field_count),
    )


def scan_csv_by_name(files: DataFrame, folder: str, entity: Entity) -> RawScanResult:
    """Read ``files`` by column name, allowing reordered, missing or extra columns.

    A file is accepted if its header contains the entity's id and no duplicate names. Missing columns are null,
    and values of unexpected columns are stored by name in the ``extra_values`` map.
    """
    names, line = col("names"), col("raw_line")
    is_valid_header = array_contains(names, expected_header(entity)[0]) & (
        array_distinct(names) == names
    )
    headers = with_header(files.select("file_path"), folder).withColumn(
        "names", parse_header_names(col("header"))
    )
    headers = materialize(
        headers.withColumn("accepted", coalesce(is_valid_header, lit(False)))
    )
    valid_headers = headers.filter("accepted")
    lines = filter_by_files(
        read_lines(files.sparkSession, folder, entity), valid_headers
    ).filter(~is_blank(line))
    lines = salted_join(materialize(lines), valid_headers, ["file_path"], "inner")

    repeated_headers = (
        lines.filter("raw_line = header")
        .select(*valid_headers.columns)
        .exceptAll(valid_headers)
    )
    data_lines = lines.filter("raw_line != header").unionByName(
        repeated_headers.withColumn("raw_line", col("header"))
    )
    data_lines = data_lines.withColumn("field_count", count_fields(line))
    is_well_formed = col("field_count") == size(names)
    fields = transform(
        split_fields(strip_carriage_return(line)),
        lambda text: nullif(unquoted(text), lit("")),
    )
    records = data_lines.filter(is_well_formed).withColumn(
        "record", map_from_arrays(names, fields)
    )

    def parse_field(field: Field) -> Column:
        text = col("record")[field.source_name.lower()]
        return (read_bigint(text) if field.data_type == "bigint" else text).alias(
            field.column
        )

    extra_values = map_filter(
        "record", lambda name, _: ~array_contains(expected_header(entity), name)
    )
    rows = records.select(
        *map(parse_field, entity.fields),
        col("file_path").alias("source_file"),
        when(size(extra_values) > 0, extra_values).alias(EXTRA_VALUES_COLUMN),
    )
    return _build_scan_result(
        entity, headers, rows, data_lines.filter(~is_well_formed), size(names)
    )


def _build_scan_result(
    entity: Entity,
    headers: DataFrame,
    rows: DataFrame,
    malformed_lines: DataFrame,
    expected_field_count: Column,
) -> RawScanResult:
    malformed_lines = malformed_lines.withColumn(
        "raw_line", strip_carriage_return(col("raw_line"))
    )
    reason = when(
        col("field_count") < expected_field_count, "too_few_fields"
    ).otherwise("too_many_fields")
    rejected_files = build_quarantine_entries(
        headers.filter("NOT accepted"), entity, lit("bad_header")
    )
    quarantine_entries = rejected_files.unionByName(
        build_quarantine_entries(malformed_lines, entity, reason)
    )
    return RawScanResult(
        headers.select("file_path", "accepted"), rows, quarantine_entries
    )


def _records_to_rows(records: DataFrame, entity: Entity, typed: bool) -> DataFrame:
    last_column = entity.columns[-1]
    fields = [
        col("fields")[index].alias(column)
        for index, column in enumerate(entity.columns)
    ]
    untyped_rows = (
        records.withColumn("fields", split_fields(col("raw_line")))
        .select(*fields, col("file_path").alias("source_file"))
        .withColumn(last_column, strip_carriage_return(col(last_column)))
        .withColumns({column: unquoted(col(column)) for column in entity.columns})
    )
    return untyped_rows.withColumns(
        {
            column: (
                read_bigint(column)
                if typed and data_type == "bigint"
                else nullif(column, lit(""))
            )
            for _, column, data_type in entity.fields
        }
    )
