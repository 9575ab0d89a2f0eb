"""Read and unpack folders that an export stores as tables with one row per file.

``source_files`` is a source folder that has not been loaded yet. ``landed_files`` holds the files
that an earlier landing run copied from it to the raw folder.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import Entity
from tillhouse.session import run_concurrently, use_utc
from tillhouse.sources.files import is_entity_file, unpack_folder
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.storage import Location


def read_packed_folder(
    spark: SparkSession, export: str, table: str = "source_files"
) -> DataFrame:
    """Read the ``file_path``, ``modified_at`` and ``file_bytes`` of every packed file."""
    schema = "file_path string, modified_at timestamp, file_bytes binary"
    return use_utc(spark).read.schema(schema).parquet(f"{export}/{table}.parquet")


def unpack_source(spark: SparkSession, export: str, table: str = "source_files") -> str:
    """Unpack the export's source files into a scratch folder and return its path."""
    return unpack_folder(
        read_packed_folder(spark, export, table), new_scratch_path(spark)
    )


def resolve_source_folder(spark: SparkSession, folder: str) -> str:
    """Return the path of the source files, unpacking them first if ``folder`` is an export."""
    if Location(spark, f"{folder}/source_files.parquet").exists():
        return unpack_source(spark, folder)
    return Location(use_utc(spark), folder).require_folder()


def create_landed_lake(
    spark: SparkSession, export: str, entity: Entity | None = None
) -> Lake:
    """Create a scratch lake with the export's source files in its raw folder, optionally for just one entity."""
    lake = Lake.in_scratch(spark)
    files = read_packed_folder(spark, export)
    unpack_folder(
        files.filter(is_entity_file(entity)) if entity else files, lake.raw_folder
    )
    return lake


def create_partially_landed_lake(spark: SparkSession, export: str) -> tuple[Lake, str]:
    """Return a scratch lake with the export's landed files in its raw folder, and the unpacked source folder."""
    lake = Lake.in_scratch(spark)
    _, source_folder = run_concurrently(
        spark,
        partial(
            unpack_folder,
            read_packed_folder(spark, export, "landed_files"),
            lake.raw_folder,
        ),
        partial(unpack_source, spark, export),
    )
    return lake, source_folder
