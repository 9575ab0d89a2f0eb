"""File discovery helpers and the scan result type shared by the CSV and JSON readers."""

from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    lit,
    octet_length,
    replace,
    url_decode,
    when,
)

from tillhouse.entities import Entity
from tillhouse.operators.frames import empty_frame
from tillhouse.operators.skew import salted_join
from tillhouse.sources.storage import Location

QUARANTINE_SCHEMA = (
    "file_path string, entity string, reason string, field_count int, raw_line string"
)
MAX_BROADCAST_PATH_BYTES = 64 << 20
# On a local file system, Hadoop looks for a checksum file next to each file. Source files have no
# reliable checksum files, and the lookup fails on names that contain a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


class RawScanResult(NamedTuple):
    """The result of reading an entity's files.

    files: ``file_path`` and whether the file was ``accepted``.
    rows: the business columns and ``source_file`` of every record.
    refused: the rejected files and lines, as returned by ``build_quarantine_entries``.
    """

    files: DataFrame
    rows: DataFrame
    refused: DataFrame


def build_quarantine_entries(
    refused: DataFrame, entity: Entity, reason: Column
) -> DataFrame:
    """Build quarantine rows for rejected files or lines. Only lines have a ``field_count`` and a ``raw_line``."""
    detail_columns = [
        col(name) if name in refused.columns else lit(None).cast(data_type).alias(name)
        for name, data_type in (("field_count", "int"), ("raw_line", "string"))
    ]
    return refused.select(
        "file_path",
        lit(entity.name).alias("entity"),
        reason.alias("reason"),
        *detail_columns,
    )


def filter_by_files(
    rows: DataFrame, files: DataFrame, how: str = "left_semi", column: str = "file_path"
) -> DataFrame:
    """Keep the ``rows`` whose ``column`` matches a ``file_path`` in ``files``, or exclude them with 'left_anti'.

    The paths are broadcast if their total size is within the limit, to avoid shuffling the rows.
    """
    paths = files.select(col("file_path").alias(column))
    path_bytes = paths.agg(F.sum(octet_length(column))).first()[0]
    if not path_bytes:
        return rows.filter(lit(how == "left_anti"))
    if path_bytes <= MAX_BROADCAST_PATH_BYTES:
        return rows.join(broadcast(paths), column, how).select(*rows.columns)
    return salted_join(rows, paths, [column], how).select(*rows.columns)


def read_text(
    spark: SparkSession, folder: str, entity: Entity, streaming: bool = False, **options
) -> DataFrame:
    """Read the entity's files with Spark's text source, returning ``file_path``, ``size_bytes`` and ``value``.

    Recursive file lookup disables partition discovery. Files in subfolders are then pruned by path
    before they are opened.
    """
    location = Location(spark, f"{folder}/{entity.name}")
    if streaming:
        location.make_folder()
    elif not location.is_folder():
        return empty_frame(spark, "file_path string, size_bytes bigint, value string")
    reader = (spark.readStream if streaming else spark.read).options(
        **_NO_CHECKSUM_OPTIONS, **options
    )
    text = reader.load(
        location.qualified,
        "text",
        pathGlobFilter=entity.file_glob,
        recursiveFileLookup=True,
    )
    file_name = _percent_decode(col("_metadata.file_name"))
    expected_path = concat(lit(unquote(urlsplit(location.uri).path) + "/"), file_name)
    is_direct_child = _percent_decode(col("_metadata.file_path")).endswith(
        expected_path
    )
    file_path = concat(lit(f"{entity.name}/"), file_name).alias("file_path")
    return text.filter(is_direct_child).select(
        file_path, col("_metadata.file_size").alias("size_bytes"), "value"
    )


def _percent_decode(path: Column) -> Column:
    decoded = url_decode(replace(path, lit("+"), lit("%2B")))
    return when(path.contains("%"), decoded).otherwise(path)
