"""Incremental file ingestion and compaction for the bronze tables."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tillhouse.entities import ENTITIES, LINEAGE_COLUMNS, Entity
from tillhouse.incremental.batch import MergeBatch, merge_batch
from tillhouse.incremental.tables import (
    BRONZE,
    LOADED_FILES,
    QUARANTINE,
    WITHDRAWN,
    MergedTable,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import salted_join
from tillhouse.plans.raw import fingerprint_raw
from tillhouse.session import run_concurrently, using_settings
from tillhouse.sources.csv_files import read_lines, scan_csv
from tillhouse.sources.files import is_entity_file, list_entity_files, with_hash
from tillhouse.sources.json_files import read_documents, scan_json
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw_scan import RawScanResult, filter_by_files
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import Location

_FILE_METADATA_COLUMNS = ["file_path", "size_bytes", "modified_ns"]
# AQE coalesces an aggregation's shuffle partitions to within this size range, and each is written as one file.
_LARGE_FILES_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "512m",
}
# By default Spark packs at most 32 files into a task, however small, and each task writes its own output files.
_MANY_FILES_PER_TASK_CONF = {"spark.sql.files.openCostInBytes": "128k"}


def update_bronze(lake: Lake, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Ingest new and changed raw files and return the ``action`` taken for each ``source_file``.

    The action is 'added', 'reloaded' or 'kept'. ``audit.loaded_files`` records each file with its content
    hash and is committed atomically with the rows, so reruns are idempotent.
    """
    with merge_batch(lake) as batch, using_settings(
        lake.spark, _MANY_FILES_PER_TASK_CONF
    ):
        files = materialize(_classify_raw_files(batch, entities))
        load_time = lit(datetime.now(UTC))
        files_to_load = files.filter("action != 'kept'")
        run_concurrently(
            lake.spark,
            partial(_record_loaded_files, batch, files.filter("restamped"), load_time),
            *[
                partial(
                    _load_files,
                    batch,
                    entity,
                    files_to_load.filter(is_entity_file(entity)),
                    load_time,
                )
                for entity in entities
            ],
        )
    return files.selectExpr("file_path AS source_file", "action")


def adopt_bronze(batch: MergeBatch) -> None:
    """Bootstrap incremental state from a full refresh's bronze tables, so their files are not ingested again.

    A table is skipped, and reloaded later, if any of its raw files landed after it was written.
    """
    lake = batch.lake
    raw_files = fingerprint_raw(lake)

    def bootstrap_entity(entity: Entity) -> DataFrame:
        tables = (BRONZE[entity], QUARANTINE[entity])
        files = raw_files.filter(is_entity_file(entity))
        max_modified_ns = files.agg(F.max("modified_ns")).first()[0] or 0
        if not all(
            _was_refreshed_since(lake, table.name, max_modified_ns) for table in tables
        ):
            return batch.stored(LOADED_FILES)
        batch.replace_partitions(
            BRONZE[entity],
            [],
            lake.read(BRONZE[entity].name).select(*entity.columns, *LINEAGE_COLUMNS),
        )
        quarantined = lake.read(QUARANTINE[entity].name)
        all_records = union_all(
            [
                batch.current(BRONZE[entity]).withColumnRenamed(
                    "source_file", "file_path"
                ),
                quarantined,
            ]
        )
        load_time = coalesce(F.min("ingest_timestamp"), lit(datetime.now(UTC))).alias(
            "ingest_timestamp"
        )
        load_times = batch.materialize(all_records.groupBy("file_path").agg(load_time))
        batch.replace_partitions(
            QUARANTINE[entity], [], salted_join(quarantined, load_times, ["file_path"])
        )
        return files.join(load_times, "file_path")

    loaded_files = run_concurrently(
        lake.spark, *[partial(bootstrap_entity, entity) for entity in ENTITIES]
    )
    batch.merge(LOADED_FILES, batch.stored(LOADED_FILES), union_all(loaded_files))


def _was_refreshed_since(lake: Lake, table: str, timestamp_ns: int) -> bool:
    success_marker = Location(lake.spark, f"{lake.folder(table)}/_SUCCESS")
    return (
        lake.has_layout(table, None)
        and success_marker.exists()
        and success_marker.modified_ns > timestamp_ns
    )


def _classify_raw_files(batch: MergeBatch, entities: Sequence[Entity]) -> DataFrame:
    """Return each raw file with its action and its previous load time, if any.

    Landing updates a file's modification time on every write, so only files with new or changed
    metadata (``restamped``) are hashed.
    """
    folder = batch.lake.raw_folder
    loaded_files = batch.stored(LOADED_FILES)
    raw_files = batch.materialize(
        union_all(list_entity_files(batch.spark, folder, entity) for entity in entities)
    )
    previous_loads = loaded_files.selectExpr(
        "file_path", "sha256 AS loaded_sha256", "ingest_timestamp"
    )
    action = (
        when(isnull("loaded_sha256"), "added")
        .when(col("loaded_sha256") != col("sha256"), "reloaded")
        .otherwise("kept")
    )
    modified = (
        with_hash(
            raw_files.join(loaded_files, _FILE_METADATA_COLUMNS, "left_anti"), folder
        )
        .join(previous_loads, "file_path", "left")
        .select(
            *loaded_files.columns, action.alias("action"), lit(True).alias("restamped")
        )
    )
    unmodified = raw_files.join(loaded_files, _FILE_METADATA_COLUMNS).selectExpr(
        "*", "'kept' AS action", "false AS restamped"
    )
    return modified.unionByName(unmodified)


def _record_loaded_files(
    batch: MergeBatch, files: DataFrame, load_time: Column
) -> None:
    loaded_at = when(col("action") == "kept", col("ingest_timestamp")).otherwise(
        load_time
    )
    existing_entries = batch.stored(LOADED_FILES).join(files, "file_path", "left_semi")
    batch.merge(
        LOADED_FILES, existing_entries, files.withColumn("ingest_timestamp", loaded_at)
    )


def _load_files(
    batch: MergeBatch, entity: Entity, files: DataFrame, load_time: Column
) -> None:
    """Load the given files, replacing any rows previously ingested from them."""
    min_modified_ns = files.agg(F.min("modified_ns")).first()[0]
    if min_modified_ns is None and batch.has(BRONZE[entity]):
        return
    scan = _scan_files(batch, entity, files, min_modified_ns or 0)
    load_times = files.select(
        explode(array("ingest_timestamp", load_time)).alias("ingest_timestamp")
    )
    partitions = batch.partitions_of(BRONZE[entity], load_times.dropna())
    reloaded_files = files.filter("action = 'reloaded'")

    def replace_rows(table: MergedTable, rows: DataFrame) -> None:
        rows = rows.withColumn("ingest_timestamp", load_time)
        if partitions:
            rows = rows.unionByName(
                filter_by_files(
                    batch.stored(table, partitions),
                    reloaded_files,
                    "left_anti",
                    *table.keys,
                )
            )
        # All rows of a load go to one partition, so shuffling by partition would only reduce parallelism.
        batch.replace_partitions(table, partitions, rows.filter("false"), in_place=rows)

    def record_withdrawn_ids(table: MergedTable) -> None:
        if partitions and not reloaded_files.isEmpty():
            withdrawn = filter_by_files(
                batch.stored(BRONZE[entity], partitions),
                reloaded_files,
                column="source_file",
            )
            ids = withdrawn.select(
                entity.id_column, "source_file", load_time.alias("ingest_timestamp")
            ).distinct()
            batch.replace_partitions(
                table, partitions, ids.unionByName(batch.stored(table, partitions))
            )

    run_concurrently(
        batch.spark,
        partial(replace_rows, BRONZE[entity], scan.rows),
        partial(replace_rows, QUARANTINE[entity], scan.refused),
        partial(record_withdrawn_ids, WITHDRAWN[entity]),
    )


def _scan_files(
    batch: MergeBatch, entity: Entity, files: DataFrame, min_modified_ns: int
) -> RawScanResult:
    """Scan the given raw files, using ``modifiedAfter`` to avoid opening files that predate all of them."""
    folder = batch.lake.raw_folder
    modified_after = datetime.fromtimestamp(
        min_modified_ns // 10**9 - 1, UTC
    ).strftime("%Y-%m-%dT%H:%M:%S")
    read, scan = (
        (read_lines, scan_csv) if entity.is_csv else (read_documents, scan_json)
    )
    text_df = filter_by_files(
        read(batch.spark, folder, entity, modifiedAfter=modified_after), files
    )
    return scan(files, text_df, folder, entity, keep=batch.materialize)


def compact_bronze(lake: Lake, entity: Entity, bronze: DataFrame) -> DataFrame:
    """Deduplicate raw records and write them to ``bronze.<entity>_compacted`` in a few large files.

    Each record keeps the lineage of its first ingestion and gains ``last_ingest_timestamp`` and a ``copies``
    count. If ``copies`` does not sum to the input row count, the job fails and the existing table is preserved.
    """
    # This is a sort-based aggregation. A leading hash avoids comparing entire records that share an id.
    deduplicated = bronze.groupBy(xxhash64(*entity.columns), *entity.columns).agg(
        F.min(struct("ingest_timestamp", "source_file")).alias("first"),
        F.max("ingest_timestamp").alias("last_ingest_timestamp"),
        count("*").alias("copies"),
    )
    flattened = deduplicated.select(
        *entity.columns,
        "first.source_file",
        "first.ingest_timestamp",
        *deduplicated.columns[-2:],
    )

    def verify_row_count(compacted: DataFrame) -> None:
        total_copies = compacted.agg(F.sum("copies")).first()[0] or 0
        input_count = bronze.count()
        if total_copies != input_count:
            raise RuntimeError(
                f"compacted {entity.name} cover {total_copies} rows, but {input_count} were delivered"
            )

    with using_settings(lake.spark, _LARGE_FILES_CONF):
        return lake.replace(
            f"bronze.{entity.name}_compacted", flattened, verify=verify_row_count
        )
