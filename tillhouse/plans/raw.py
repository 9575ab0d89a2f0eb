"""Raw layer: an exact copy of the source folder, from which every downstream layer can be rebuilt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from tillhouse.entities import ENTITIES
from tillhouse.operators.skew import salted_join
from tillhouse.sources.files import (
    is_entity_file,
    copy_files_lazily,
    list_files,
    with_hash,
)
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import Location

_INVENTORY_TABLE = "audit.raw_files"
_FILE_METADATA_COLUMNS = ["file_path", "size_bytes", "modified_ns"]


def land_all_files(lake: Lake, source: str) -> DataFrame:
    """Copy every source file, byte for byte, to the same path in the raw folder.

    Existing copies are overwritten, and files deleted from the source are retained. Returns the table
    ``audit.raw_files``: size and SHA-256 of each file now in the raw folder, and an ``in_source`` flag.
    """
    copied = materialize(
        copy_files_lazily(
            _list_source_files(lake, source).select("file_path"),
            source,
            lake.raw_folder,
        )
    )
    raw_files = list_files(lake.spark, lake.raw_folder).select(
        "file_path", "modified_ns"
    )
    retained = with_hash(
        raw_files.join(copied, "file_path", "left_anti"), lake.raw_folder
    )
    landed = copied.withColumn("in_source", lit(True)).join(raw_files, "file_path")
    return lake.replace(
        _INVENTORY_TABLE,
        landed.unionByName(retained.withColumn("in_source", lit(False))),
    ).drop("modified_ns")


def land_changed_files(lake: Lake, source: str) -> DataFrame:
    """Copy only new and changed source files to the raw folder.

    Source modification times are unreliable, so changes are detected by hash. Raw file hashes are cached in
    ``audit.raw_files``, and a raw file is rehashed only if it was modified externally. Returns the table
    ``audit.raw_landing``: each path's ``action`` ('new', 'changed', 'unchanged' or 'gone_at_source'),
    its source and raw sizes before the copy, and the bytes copied.
    """
    incoming = fingerprint_source(lake, source).withColumnsRenamed(
        {"size_bytes": "source_bytes", "sha256": "offered"}
    )
    existing = fingerprint_raw(lake)
    joined = incoming.join(
        existing.withColumnRenamed("size_bytes", "landed_bytes"), "file_path", "full"
    )
    action = (
        when(isnull("landed_bytes"), "new")
        .when(isnull("source_bytes"), "gone_at_source")
        .when(col("offered") == col("sha256"), "unchanged")
        .otherwise("changed")
    )
    # Materialize the plan before copying, so a retried task cannot mistake its own output for an existing file.
    copy_plan = materialize(
        joined.select(
            "file_path", action.alias("action"), "source_bytes", "landed_bytes"
        )
    )
    needs_copy = col("action").isin("new", "changed")
    copied = materialize(
        copy_files_lazily(
            copy_plan.filter(needs_copy).select("file_path"), source, lake.raw_folder
        )
    )
    copied_with_mtime = copied.join(
        list_files(lake.spark, lake.raw_folder), ["file_path", "size_bytes"]
    )
    source_flags = copy_plan.select(
        "file_path", isnotnull("source_bytes").alias("in_source")
    )
    inventory = existing.join(copied, "file_path", "left_anti").unionByName(
        copied_with_mtime
    )
    lake.replace(_INVENTORY_TABLE, inventory.join(source_flags, "file_path"))
    copied_bytes = when(needs_copy, col("source_bytes")).otherwise(0)
    return lake.replace(
        "audit.raw_landing", copy_plan.withColumn("copied_bytes", copied_bytes)
    )


def fingerprint_raw(lake: Lake) -> DataFrame:
    """Return the size, modification time and ``sha256`` of every raw file."""
    raw_files = materialize(list_files(lake.spark, lake.raw_folder))
    if not Location(lake.spark, lake.folder(_INVENTORY_TABLE)).exists():
        return materialize(with_hash(raw_files, lake.raw_folder))
    inventory = lake.read(_INVENTORY_TABLE).drop("in_source")
    rehashed = with_hash(
        raw_files.join(inventory, _FILE_METADATA_COLUMNS, "left_anti"), lake.raw_folder
    )
    return materialize(
        raw_files.join(inventory, _FILE_METADATA_COLUMNS).unionByName(rehashed)
    )


def fingerprint_source(lake: Lake, source: str) -> DataFrame:
    """Return the ``file_path``, ``size_bytes`` and ``sha256`` of every file in a source folder."""
    return with_hash(_list_source_files(lake, source).select("file_path"), source)


def write_manifest(lake: Lake, fingerprints: DataFrame) -> DataFrame:
    """Write ``audit.source_manifest``, which identifies duplicate files and files that no load reads.

    ``entity`` is the file's target table, if any. ``same_content_files`` counts files with identical
    content. The first by path is treated as the original, and the rest reference it in ``duplicate_of``.
    """
    files = materialize(fingerprints)
    hash_stats = files.groupBy("sha256").agg(
        count("*").alias("same_content_files"), F.min("file_path").alias("first")
    )
    manifest = salted_join(files, hash_stats, ["sha256"]).select(
        "file_path",
        coalesce(
            *[when(is_entity_file(entity), entity.name) for entity in ENTITIES]
        ).alias("entity"),
        "size_bytes",
        "same_content_files",
        nullif("first", "file_path").alias("duplicate_of"),
    )
    return lake.replace("audit.source_manifest", manifest)


def _list_source_files(lake: Lake, source: str) -> DataFrame:
    return list_files(lake.spark, Location(lake.spark, source).require_folder())
