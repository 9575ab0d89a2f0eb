"""Bronze layer: unmodified raw records with their source file and ingestion timestamp."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, substring_index

from tillhouse.entities import ENTITIES, Entity
from tillhouse.operators.frames import union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import scan_csv_folder
from tillhouse.sources.json_files import scan_json_folder
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw_scan import RawScanResult


def scan_raw(lake: Lake, entity: Entity) -> RawScanResult:
    """Read an entity's CSV or JSON files from the raw folder."""
    scan_folder = scan_csv_folder if entity.is_csv else scan_json_folder
    return scan_folder(lake.spark, lake.raw_folder, entity)


def with_ingest_timestamp(df: DataFrame) -> DataFrame:
    """Add ``ingest_timestamp`` as a literal, so it is the same for all rows and stable on recomputation."""
    return df.withColumn("ingest_timestamp", lit(datetime.now(UTC)))


def load_entity(lake: Lake, entity: Entity) -> RawScanResult:
    """Overwrite ``bronze.<entity>`` and ``quarantine.<entity>``, and return the written tables."""
    scan = scan_raw(lake, entity)
    bronze_df, quarantine_df = run_concurrently(
        lake.spark,
        partial(
            lake.replace, f"bronze.{entity.name}", with_ingest_timestamp(scan.rows)
        ),
        partial(lake.replace, f"quarantine.{entity.name}", scan.refused),
    )
    return RawScanResult(scan.files, bronze_df, quarantine_df)


def refresh_bronze(lake: Lake) -> DataFrame:
    """Rebuild the four bronze tables from the raw folder.

    Returns load statistics per file: whether it was ``accepted``, its ``loaded_rows`` and its
    ``quarantined_lines``.
    """
    results = run_concurrently(
        lake.spark, *[partial(load_entity, lake, entity) for entity in ENTITIES]
    )
    audit_df = union_all(
        df
        for result in results
        for df in (
            result.files.selectExpr("file_path AS source_file", "accepted"),
            result.rows.selectExpr("source_file", "true AS loaded"),
            result.refused.selectExpr("file_path AS source_file", "field_count"),
        )
    )
    return audit_df.groupBy("source_file").agg(
        substring_index("source_file", "/", 1).alias("entity"),
        F.max("accepted").alias("accepted"),
        count("loaded").alias("loaded_rows"),
        count("field_count").alias("quarantined_lines"),
    )


def collect_quarantine(lake: Lake) -> DataFrame:
    """Write all files and lines that a load would reject to ``quarantine.raw_files``, without loading bronze."""
    scans = run_concurrently(
        lake.spark, *[partial(scan_raw, lake, entity) for entity in ENTITIES]
    )
    return lake.replace(
        "quarantine.raw_files", union_all(scan.refused for scan in scans)
    )
