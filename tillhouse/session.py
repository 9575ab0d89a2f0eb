"""Spark session configuration and concurrent job execution."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

FILE_TASKS_PER_CORE = 3
DEFAULT_SETTINGS = {
    # Spark's default Parquet timestamp encoding (INT96) has no statistics, which prevents data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Nightly batches consist of many small files, so pack more of them into each task than the default.
    "spark.sql.files.openCostInBytes": "1m",
    # One merge overflows the default codegen cache, so the next merge would recompile every class.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Sizing is left to ``settings`` or ``spark-submit``; both override the defaults."""
    requested_conf = (
        SparkConf().setAppName("tillhouse").setAll(list((settings or {}).items()))
    )
    active_conf = SparkContext.getOrCreate(
        requested_conf.setMaster(master) if master else requested_conf
    ).getConf()
    defaults = {
        name: value
        for name, value in DEFAULT_SETTINGS.items()
        if not active_conf.contains(name)
    }
    return use_utc(
        SparkSession.builder.config(map=defaults | (settings or {})).getOrCreate()
    )


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC: days, months and hashed version keys all depend on the time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def using_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a wide transformation in this session."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def file_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for file I/O. Each opens its own connections, so a few per core are enough."""
    uses_dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    if uses_dynamic_allocation:
        return get_parallelism(spark)
    return min(
        get_parallelism(spark),
        FILE_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within Spark's auto-broadcast join threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently, so that small tables don't leave the cluster idle.

    Results are returned in the order of ``jobs``. Waits for all jobs to finish before raising the first failure.
    """
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
