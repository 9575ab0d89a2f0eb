"""Ingest CSV files into a bronze table exactly once as they arrive in the raw folder."""

import codecs
import hashlib
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import Entity
from tillhouse.plans.bronze import with_ingest_timestamp
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import read_lines, scan_csv
from tillhouse.sources.files import list_entity_files, with_hash
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw_scan import QUARANTINE_SCHEMA, build_quarantine_entries
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.storage import Location
from tillhouse.streaming.runner import FILE_SOURCE_OPTIONS, start_stream

_EMPTY_FILE_CONTENTS = (b"", codecs.BOM_UTF8)
_EMPTY_FILES_BATCH_ID = -1


def stream_bronze(
    lake: Lake, entity: Entity, every: str | None = None
) -> StreamingQuery:
    """Load an entity's new files into ``bronze.<entity>`` and ``quarantine.<entity>``.

    Each micro-batch writes its own partition of both tables and overwrites it on retry. Empty files
    never appear in the stream, so they are detected and quarantined each time it starts.
    """
    bronze_table = f"bronze.{entity.name}"
    quarantine_table = f"quarantine.{entity.name}"
    schemas = {bronze_table: entity.bronze_schema, quarantine_table: QUARANTINE_SCHEMA}
    for table, schema in schemas.items():
        lake.require_layout(table, "batch_id")
        Location(lake.spark, lake.folder(table)).make_folder()
        lake.register_partitions(table, schema, "batch_id")

    def write_partition(table: str, batch_id: int, df: DataFrame) -> None:
        lake.replace_partition(table, "batch_id", batch_id, df)
        lake.register_partitions(table, schemas[table], "batch_id")

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        files = lines.select("file_path").distinct()
        with create_scratch_folder(lake.spark) as scratch:
            scan = scan_csv(
                files,
                lines,
                lake.raw_folder,
                entity,
                keep=lambda df: materialize(df, scratch.new_path()),
            )
            run_concurrently(
                lake.spark,
                partial(
                    write_partition,
                    bronze_table,
                    batch_id,
                    with_ingest_timestamp(scan.rows),
                ),
                partial(write_partition, quarantine_table, batch_id, scan.refused),
            )

    write_partition(
        quarantine_table,
        _EMPTY_FILES_BATCH_ID,
        build_quarantine_entries(
            _find_empty_files(lake, entity), entity, lit("bad_header")
        ),
    )
    lines = read_lines(
        lake.spark, lake.raw_folder, entity, streaming=True, **FILE_SOURCE_OPTIONS
    )
    return start_stream(lake, f"bronze_{entity.name}", lines, process_batch, every)


def _find_empty_files(lake: Lake, entity: Entity) -> DataFrame:
    files = list_entity_files(lake.spark, lake.raw_folder, entity)
    candidates = with_hash(
        files.filter(col("size_bytes").isin(*map(len, _EMPTY_FILE_CONTENTS))),
        lake.raw_folder,
    )
    return candidates.filter(
        col("sha256").isin(
            [hashlib.sha256(content).hexdigest() for content in _EMPTY_FILE_CONTENTS]
        )
    )
