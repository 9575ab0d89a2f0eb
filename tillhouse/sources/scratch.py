"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import atexit
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.storage import TempFolder, get_schema_location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SCHEMA_PREFIX = "scratch_"

_app_folders: dict[str, TempFolder] = {}
_app_folders_lock = threading.Lock()
_scoped_folder: ContextVar[TempFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's folder under ``spark.checkpoint.dir``, which is deleted on exit."""
    return _get_current_folder(spark).new_path()


def create_scratch_folder(spark: SparkSession) -> TempFolder:
    """Return a new scratch folder for short-lived results that can be deleted before the program exits."""
    return TempFolder(spark, _get_current_folder(spark).qualified, "step")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch space that this thread allocates inside the ``with`` block when the block exits."""
    with create_scratch_folder(spark) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def _get_current_folder(spark: SparkSession) -> TempFolder:
    if scoped := _scoped_folder.get():
        return scoped
    app_id = spark.sparkContext.applicationId
    with _app_folders_lock:
        if app_id not in _app_folders:
            _app_folders[app_id] = TempFolder(
                spark, get_checkpoint_root(spark), "tillhouse"
            )
        return _app_folders[app_id]


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using scratch space by default.

    This truncates the lineage like ``checkpoint()``. Parquet also lets downstream steps prune columns,
    count rows from metadata and choose join strategies based on the actual data size.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch folder and drop its scratch lakes from the catalog.

    DataFrames that were materialized there become unreadable.
    """
    with _app_folders_lock:
        folder = _app_folders.pop(spark.sparkContext.applicationId, None)
    if folder is None:
        return
    for (schema,) in spark.sql(f"SHOW SCHEMAS LIKE '{SCHEMA_PREFIX}*'").collect():
        if get_schema_location(spark, schema).startswith(f"{folder.qualified}/"):
            spark.sql(f"DROP SCHEMA {schema} CASCADE")
    folder.discard()


@atexit.register
def _cleanup_scratch_folders() -> None:
    for folder in _app_folders.values():
        # The JVM may have already shut down.
        with suppress(Py4JError, OSError):
            folder.discard()
