"""Split a large JSON array across tasks, which Spark's built-in sources cannot do.

A task that starts mid-file cannot distinguish a top-level comma from one inside a string or object.
Each block is therefore summarized first, and running sums over the summaries give the parser state
at the start of each block. The file is then split at one top-level comma per block. It is a valid
array if and only if every chunk, once enclosed in brackets, is a valid non-empty array.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lead,
    least,
    lit,
    row_number,
    sequence,
)

from tillhouse.session import file_task_count
from tillhouse.sources import json_tasks
from tillhouse.sources.files import run_task

cloudpickle.register_pickle_by_value(json_tasks)

_SUMMARY_SCHEMA = {
    "odd_quotes": "boolean",
    "descent_from_outside": "bigint",
    "descent_from_inside": "bigint",
}


def read_json_chunks(files: DataFrame, folder: str, chunk_bytes: int) -> DataFrame:
    """Split ``files`` into JSON arrays of about ``chunk_bytes``, returning ``file_path``, ``piece`` and ``value``."""
    files = files.select("file_path", "size_bytes")
    splits = _find_split_offsets(files, folder, chunk_bytes).selectExpr(
        *files.columns, "cut AS start", "true AS is_cut"
    )
    start_offsets = files.selectExpr("*", "0L AS start", "false AS is_cut").union(
        splits
    )
    file_window = Window.partitionBy("file_path").orderBy("start", "is_cut")
    chunks = start_offsets.withColumns(
        {
            "end": coalesce(lead("start").over(file_window), "size_bytes"),
            "piece": row_number().over(file_window),
        }
    )
    contents = run_task(
        json_tasks.read_piece,
        _repartition_ranges(chunks),
        [folder],
        {"content": "binary"},
        batch_rows=1,
    )
    return contents.selectExpr("file_path", "piece", "string(content) AS value")


def _find_split_offsets(files: DataFrame, folder: str, block_bytes: int) -> DataFrame:
    start_offsets = sequence(lit(0), col("size_bytes") - 1, lit(block_bytes))
    blocks = files.withColumn("start", explode(start_offsets))
    blocks = blocks.withColumn("end", least(col("start") + block_bytes, "size_bytes"))
    preceding_window = (
        Window.partitionBy("file_path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    depth_delta = expr("if(inside_string, descent_from_inside, descent_from_outside)")
    block_states = (
        run_task(
            json_tasks.summarize_block,
            _repartition_ranges(blocks),
            [folder],
            _SUMMARY_SCHEMA,
        )
        .withColumn(
            "inside_string", count_if("odd_quotes").over(preceding_window) % 2 == 1
        )
        .withColumn(
            "depth", coalesce(F.sum(depth_delta).over(preceding_window), lit(0))
        )
    )
    return run_task(
        json_tasks.find_cut,
        _repartition_ranges(block_states.filter("start > 0")),
        [folder],
        {"cut": "bigint"},
    )


def _repartition_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.repartition(file_task_count(ranges.sparkSession))
