"""Replay historical data to a stream in waves, to test or backfill a streaming job.

The waves cover equal time intervals, oldest first, and together they deliver all data exactly once.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, unix_seconds, width_bucket

from tillhouse.sources.files import unpack_folder
from tillhouse.sources.scratch import new_scratch_path

NUM_WAVES = 3


def replay_feed(feed_df: DataFrame, num_waves: int = NUM_WAVES) -> Iterator[str]:
    """Append a feed to a new inbox directory in waves by ingestion time, yielding its path after each wave."""
    inbox = new_scratch_path(feed_df.sparkSession)
    for wave_df in _split_into_waves(feed_df, "ingest_timestamp", num_waves):
        wave_df.write.parquet(inbox, mode="append", compression="zstd")
        yield inbox


def replay_files(
    packed_df: DataFrame, output_dir: str, num_waves: int = NUM_WAVES
) -> Iterator[str]:
    """Unpack files into ``output_dir`` in waves by modification time, yielding its path after each wave."""
    for wave_df in _split_into_waves(packed_df, "modified_at", num_waves):
        yield unpack_folder(wave_df, output_dir)


def _split_into_waves(
    df: DataFrame, timestamp_col: str, num_waves: int
) -> Iterator[DataFrame]:
    epoch_seconds = coalesce(unix_seconds(timestamp_col), lit(0))
    min_seconds, max_seconds = df.agg(
        F.min(epoch_seconds), F.max(epoch_seconds)
    ).first()
    bucket = width_bucket(
        epoch_seconds, lit(min_seconds or 0), lit((max_seconds or 0) + 1), num_waves
    )
    return (df.filter(bucket == wave_number) for wave_number in range(1, num_waves + 1))
