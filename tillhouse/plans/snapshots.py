"""Publish the star schema as atomic snapshots, so that readers never see a partial refresh.

Each snapshot is one partition of the five tables in the ``snapshots`` layer. All five views look up
the active snapshot in a small publish log. Each publish or rollback appends a single file to that log,
which switches all five views atomically.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillhouse.functions.money import total
from tillhouse.operators.frames import union_all
from tillhouse.plans.gold import STAR_KEYS, build_star
from tillhouse.plans.serving import SERVING_SCHEMA, sql_path_reference, replace_views
from tillhouse.sources.lake import Lake
from tillhouse.sources.storage import Location

_PUBLISH_LOG_TABLE = "snapshots.served"


class SnapshotManager:
    """Manage a lake's snapshots and serve the active one through views in ``schema``."""

    def __init__(self, lake: Lake, schema: str = SERVING_SCHEMA):
        self._lake = lake
        self._schema = schema
        self._log = lake.folder(_PUBLISH_LOG_TABLE)

    def publish(self, read_table: Callable[[str], DataFrame] | None = None) -> int:
        """Build and activate a new snapshot, and return its ID.

        Inputs come from ``read_table`` if provided, otherwise from the lake's bronze and silver tables.
        An interrupted run leaves the active snapshot unchanged, and the next run rebuilds the same snapshot ID.
        """
        history = self.history()
        snapshot_id = max(history, default=0) + 1

        def write_partition(name: str, df: DataFrame) -> DataFrame:
            return self._lake.replace_partition(
                f"snapshots.{name}", "snapshot", snapshot_id, df
            )

        build_star(read_table or self._lake.read, write_partition)
        self._serve(snapshot_id, history)
        return snapshot_id

    def roll_back(self) -> int:
        """Reactivate the snapshot that the current one originally replaced, and return its ID."""
        history = self.history()
        first_publish_index = history.index(history[-1]) if history else 0
        if first_publish_index == 0:
            raise ValueError("there is no earlier snapshot to go back to")
        snapshot_id = history[first_publish_index - 1]
        self._serve(snapshot_id, history)
        return snapshot_id

    def history(self) -> list[int]:
        """Return snapshot IDs in activation order, one per publish or rollback, ending with the active one."""
        spark = self._lake.spark
        if not Location(spark, self._log).exists():
            return []
        log_entries = (
            spark.read.schema("step int, snapshot int").parquet(self._log).collect()
        )
        return [entry.snapshot for entry in sorted(log_entries)]

    def served_totals(self) -> DataFrame:
        """Return each view's row count and the fact table's total sales amount."""

        def compute_totals(name: str) -> DataFrame:
            amount_aggs = (
                [total("sales_amount").alias("sales_amount")]
                if name == "fact_sales"
                else []
            )
            view_df = self._lake.spark.table(f"{self._schema}.{name}")
            return view_df.agg(
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                *amount_aggs,
            )

        return union_all(compute_totals(name) for name in STAR_KEYS)

    def create_views(self) -> None:
        """Create the five views. Needed once per catalog, as switching snapshots leaves their definitions unchanged."""
        active_id_query = f"SELECT max_by(snapshot, step) FROM {sql_path_reference(self._lake, _PUBLISH_LOG_TABLE)}"
        table_refs = {
            name: sql_path_reference(self._lake, f"snapshots.{name}")
            for name in STAR_KEYS
        }
        view_queries = {
            name: f"SELECT * EXCEPT (snapshot) FROM {table_ref} WHERE snapshot = ({active_id_query})"
            for name, table_ref in table_refs.items()
        }
        replace_views(self._lake, self._schema, view_queries)

    def _serve(self, snapshot_id: int, history: list[int]) -> None:
        log_entry_df = self._lake.spark.sql(
            f"SELECT {len(history):d} AS step, {snapshot_id:d} AS snapshot"
        )
        log_entry_df.write.parquet(self._log, mode="append")
