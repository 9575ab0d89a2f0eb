"""Distributed file listing, hashing and copying.

A set of files is represented as a DataFrame with a ``file_path`` column relative to a base folder.
"""

from collections.abc import Callable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.entities import Entity
from tillhouse.session import file_task_count
from tillhouse.sources import file_tasks
from tillhouse.sources.storage import Location

cloudpickle.register_pickle_by_value(file_tasks)

LISTING_FANOUT_DEPTH = 2
_LISTING_SCHEMA = {"size_bytes": "bigint", "modified_ns": "bigint"}
_FINGERPRINT_SCHEMA = {"size_bytes": "bigint", "sha256": "string"}
_EMPTY_OR_DOT_SEGMENT = r"(?:\A|/)\.{0,2}(?:/|\z)"


def is_safe_relative_path() -> Column:
    """Check whether ``file_path`` is relative and has no empty, '.' or '..' segments."""
    return ~col("file_path").rlike(_EMPTY_OR_DOT_SEGMENT)


def is_entity_file(entity: Entity) -> Column:
    """Check whether ``file_path`` matches the entity's input path pattern."""
    return col("file_path").rlike(entity.path_pattern)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List all files recursively, including hidden and empty ones, with ``size_bytes`` and ``modified_ns``.

    The top levels are listed one at a time, so that their subtrees are distributed across tasks.
    """
    entries = _folder_entry(spark, "")
    for _ in range(LISTING_FANOUT_DEPTH):
        entries = _repartition_files(
            run_task(file_tasks.list_one_level, entries, [folder], _LISTING_SCHEMA)
        )
    return _filter_files(
        run_task(file_tasks.list_all_levels, entries, [folder], _LISTING_SCHEMA)
    )


def list_entity_files(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """List an entity's input files, with ``size_bytes`` and ``modified_ns``."""
    entries = run_task(
        file_tasks.list_one_level,
        _folder_entry(spark, entity.name),
        [folder],
        _LISTING_SCHEMA,
    )
    return _filter_files(entries).where(is_entity_file(entity))


def with_hash(files: DataFrame, folder: str) -> DataFrame:
    """Add ``size_bytes`` and ``sha256`` of each file's content."""
    return run_task(
        file_tasks.hash_file, _repartition_files(files), [folder], _FINGERPRINT_SCHEMA
    )


def with_header(files: DataFrame, folder: str) -> DataFrame:
    """Add a ``header`` column with each file's first non-blank line."""
    return run_task(
        file_tasks.read_header,
        _repartition_files(files),
        [folder],
        {"header": "string"},
    )


def copy_files_lazily(files: DataFrame, source: str, target: str) -> DataFrame:
    """Return a DataFrame that copies the files when evaluated, adding their ``size_bytes`` and ``sha256``.

    Copying is idempotent, so tasks are safe to retry.
    """
    return run_task(
        file_tasks.copy_file,
        _repartition_files(files),
        [source, target],
        _FINGERPRINT_SCHEMA,
    )


def unpack_folder(packed: DataFrame, target: str) -> str:
    """Write each row's ``file_bytes`` to its ``file_path`` under ``target``, and return ``target``.

    Unsafe paths are skipped to prevent path traversal.
    """
    Location(packed.sparkSession, target).make_folder()
    files = packed.where(is_safe_relative_path()).select("file_path", "file_bytes")
    force_evaluation(run_task(file_tasks.unpack_file, files, [target], {}))
    return target


def run_task(
    task: Callable,
    df: DataFrame,
    folders: list[str],
    added_columns: dict[str, str],
    batch_rows: int = 10_000,
) -> DataFrame:
    """Call ``task`` with each row of ``df`` and the opened ``folders``, returning its output as a DataFrame."""
    columns = dict(df.dtypes) | added_columns
    schema = StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    )
    uris = [Location(df.sparkSession, folder).uri for folder in folders]
    return df.mapInArrow(
        partial(
            file_tasks.run_on_batches, task, uris, to_arrow_schema(schema), batch_rows
        ),
        schema,
    )


def force_evaluation(df: DataFrame) -> None:
    """Evaluate a DataFrame for its side effects."""
    df.write.save(format="noop", mode="append")


def _folder_entry(spark: SparkSession, path: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        lit(path).alias("file_path"), lit(True).alias("is_folder")
    )


def _filter_files(entries: DataFrame) -> DataFrame:
    return entries.where("NOT is_folder").drop("is_folder")


def _repartition_files(files: DataFrame) -> DataFrame:
    """Distribute files across tasks. The rows are so small that Spark would otherwise use a single partition."""
    return files.repartition(file_task_count(files.sparkSession), "file_path")
