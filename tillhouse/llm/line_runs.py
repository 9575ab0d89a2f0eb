"""An LSM-style store of previously seen line hashes, organized into levels of sorted runs.

A run is a Parquet table, bucketed and sorted by ``line_hash``, that records the ``document`` owning each line. All
runs use the same bucketing, so a sort-merge join with an incoming batch shuffles only the batch. Each hash is stored
in exactly one run. When a level is full, its runs are compacted into a single run at the next level, so the number
of runs joined per batch grows logarithmically with the number of batches ingested.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.session import get_parallelism
from tillhouse.sources.storage import Location, TempFolder


class LineRunStore:
    """A new or existing store of sorted runs in ``folder``. Concurrent writers are not supported.

    A small manifest lists the runs and is replaced only after their files are fully written, so each batch commits
    atomically even if the job is interrupted. ``buckets`` applies only when creating a new store.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        runs_per_level: int = 2,
        buckets: int | None = None,
    ):
        if runs_per_level < 2:
            raise ValueError("a level must hold at least two runs")
        self._spark = spark
        self._folder = folder
        self._runs_per_level = runs_per_level
        self._manifest = Location(spark, f"{folder}/runs.json")
        initial_state = {
            "buckets": buckets or get_parallelism(spark),
            "levels": {},
            "repeats": {},
        }
        self._state = self._manifest.read_json() or initial_state
        self._written: dict[str, TempFolder] = {}

    @property
    def levels(self) -> list[int]:
        """The level of each run, oldest first."""
        return list(self._state["levels"].values())

    def add(self, batch_id: str, lines_df: DataFrame) -> DataFrame:
        """Ingest lines with ``line_hash`` and ``document`` columns and return those owned by another document.

        A line is owned by the largest ``document`` key in the first batch that contains it. The call is idempotent:
        reusing a ``batch_id`` leaves the store unchanged and returns the original result, so jobs are safe to rerun.
        """
        if batch_id not in self._state["repeats"]:
            new_hashes_df = lines_df.groupBy("line_hash").agg(
                F.max("document").alias("document")
            )
            schema_ddl = new_hashes_df.schema.toNullable().toDDL()
            self._compact(schema_ddl)
            for path in self._state["levels"]:
                new_hashes_df = new_hashes_df.join(
                    self._read(path, schema_ddl).hint("merge"), "line_hash", "left_anti"
                )
            run_path = self._write(new_hashes_df)
            duplicates_path = TempFolder(self._spark, self._folder, "repeats").qualified
            lines_df.join(
                self._read(run_path, schema_ddl), ["line_hash", "document"], "left_anti"
            ).write.parquet(duplicates_path)
            self._record(
                levels=self._state["levels"] | {run_path: 0},
                repeats=self._state["repeats"] | {batch_id: duplicates_path},
            )
        return self._spark.read.schema(lines_df.schema).parquet(
            self._state["repeats"][batch_id]
        )

    def _compact(self, schema_ddl: str) -> None:
        level = 0
        while (
            len(
                input_paths := [
                    path
                    for path, run_level in self._state["levels"].items()
                    if run_level == level
                ]
            )
            >= self._runs_per_level
        ):
            level += 1
            merged_path = self._write(
                union_all(self._read(path, schema_ddl) for path in input_paths)
            )
            remaining_runs = {
                path: run_level
                for path, run_level in self._state["levels"].items()
                if path not in input_paths
            }
            self._record(levels=remaining_runs | {merged_path: level})
            # Delete only runs written by this instance. Others leave the manifest, but their owner handles cleanup.
            for path in self._written.keys() & input_paths:
                self._written.pop(path).discard()

    def _record(self, **changes: dict) -> None:
        self._manifest.write_json(self._state | changes)
        self._state |= changes

    def _write(self, hashes_df: DataFrame) -> str:
        folder = TempFolder(self._spark, self._folder, "run")
        buckets = self._state["buckets"]
        writer = (
            hashes_df.repartition(buckets, "line_hash")
            .write.bucketBy(buckets, "line_hash")
            .sortBy("line_hash")
        )
        with self._table_name() as table:
            writer.saveAsTable(table, format="parquet", path=folder.qualified)
        self._written[folder.qualified] = folder
        return folder.qualified

    def _read(self, path: str, schema_ddl: str) -> DataFrame:
        bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._state['buckets']} BUCKETS"
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({schema_ddl}) USING parquet {bucket_spec} LOCATION :path",
                {"path": path},
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark tracks bucketing only in its catalog. The table is external, so dropping it preserves the data files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
