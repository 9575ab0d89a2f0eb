"""Helpers for reading file streams and processing their micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import Entity
from tillhouse.session import using_settings
from tillhouse.sources.lake import Lake

# Limit the micro-batch size when processing a backlog, and never skip files because of their age.
FILE_SOURCE_OPTIONS = {"maxBytesPerTrigger": 64 << 30, "maxFileAge": "36500d"}
# State never expires, so store it on disk in RocksDB and use changelog checkpointing.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed_stream(lake: Lake, inbox: str, entity: Entity) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the entity's bronze schema."""
    return (
        lake.spark.readStream.schema(entity.bronze_schema)
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(inbox)
    )


def start_stream(
    lake: Lake,
    name: str,
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    """Start the streaming query ``name``, or resume it from its checkpoint.

    If ``every`` is a trigger interval, such as '5 minutes', the query keeps running. Otherwise, it
    processes all available files and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        df.writeStream.queryName(f"{lake.name}_{name}")
        .option("checkpointLocation", lake.control_path(f"streams/{name}"))
        .outputMode("update")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with using_settings(lake.spark, _ROCKSDB_STATE_STORE_CONF):
        return writer.start()
