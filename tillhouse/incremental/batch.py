"""Atomic, crash-safe updates across multiple Parquet tables.

New partitions for all tables are written to staging folders, recorded in a single small journal file,
and only then renamed into place, so each row is encoded once. A batch that fails before the journal
is written is never committed; one that fails afterwards is rolled forward by the next batch.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

from tillhouse.incremental.tables import MergedTable, fit_id_blocks
from tillhouse.operators.changes import (
    Expansion,
    apply_changes,
    as_inserts,
    build_change_log,
    net_changes,
    get_pre_images,
)
from tillhouse.operators.frames import empty_frame, null_safe_join
from tillhouse.operators.sieve import bloom_semi_join, split_by_bloom_filter
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake, partition_and_sort, format_partition_name
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.storage import Location, TempFolder

Partitions = list[int | None]

# Each merge adds files to the partitions it changes. Above this file count per partition, small files are compacted.
MAX_LOOSE_FILES = 8
SMALL_FILE_BYTES = 32 << 20
# Merges rewrite the same rows repeatedly. zstd halves the size of hex keys, which Spark's default codec doesn't shrink.
DEFAULT_CODEC = "zstd"

_lake_locks: dict[str, Lock] = defaultdict(Lock)


class PartitionReplacement(NamedTuple):
    """A pending partition overwrite. ``staged_in`` is None if the table is new and already in place."""

    table: str
    schema: str
    partition_column: str
    staged_in: str | None


@contextmanager
def merge_batch(lake: Lake) -> Iterator["MergeBatch"]:
    """Open a batch whose merges are committed atomically when the ``with`` block exits.

    Batches within an application are serialized. Separate applications must not merge into a lake concurrently.
    """
    lake.require_parquet()
    with _lake_locks[lake.root]:
        batch = MergeBatch(lake)
        try:
            yield batch
        except BaseException:
            batch.discard_staging()
            raise
        batch.commit()
        batch.discard_staging()


class MergeBatch:
    """A multi-table transaction. Each table may be modified once; different tables may be modified concurrently.

    ``notes`` holds small JSON values that jobs persist across batches. They are committed with the tables.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        self.spark = lake.spark
        self._codec = lake.spark.conf.get(
            "spark.sql.parquet.compression.codec", DEFAULT_CODEC
        )
        self._scratch = create_scratch_folder(lake.spark)
        self._staged: list[TempFolder] = []
        self._journal = Location(lake.spark, lake.control_path("merges.json"))
        journal_state = self._journal.read_json() or {}
        self._versions: dict[str, int] = journal_state.get("versions", {})
        self._id_blocks: dict[str, str] = journal_state.get("id_blocks", {})
        self._given_up: set[str] = set(journal_state.get("given_up", []))
        self._existing = set(self._versions) - self._given_up
        self._seen: dict[str, dict[str, int]] = journal_state.get("seen", {})
        self._pending = {
            entry[0]: PartitionReplacement(*entry)
            for entry in journal_state.get("pending", [])
        }
        self.notes: dict = journal_state.get("notes", {})
        if self._pending:
            self._complete_pending()

    def has(self, table: MergedTable) -> bool:
        """Return whether the table existed at the start of the batch."""
        return table.name in self._existing

    def stored(
        self, table: MergedTable, partitions: Partitions | None = None
    ) -> DataFrame:
        """Read the table, or the given partitions, as of the start of the batch."""
        if not self.has(table) or partitions == []:
            return empty_frame(self.spark, table.schema)
        self.lake.require_layout(table.name, table.partition_column)
        folders = self._partition_folders(self.lake.folder(table.name))
        return self._read(
            table,
            (
                folders
                if partitions is None
                else folders & self._places(table, partitions)
            ),
        )

    def near(self, table: MergedTable, rows: DataFrame) -> DataFrame:
        """Read only the stored partitions that ``rows`` map to."""
        return self.stored(table, self.partitions_of(table, rows))

    def partitions_of(self, table: MergedTable, rows: DataFrame) -> Partitions:
        """Collect the distinct partition values of ``rows``: at most one per partition, and none for a new table."""
        if not self.has(table):
            return []
        return [
            value
            for (value,) in rows.selectExpr(self.partition_sql(table))
            .distinct()
            .collect()
        ]

    def partition_sql(self, table: MergedTable) -> str:
        return table.partition_sql or self._id_blocks[table.name]

    def matching(self, table: MergedTable, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``rows``, reading only the relevant partitions."""
        return bloom_semi_join(self.near(table, rows), rows, table.keys)

    def current(self, table: MergedTable) -> DataFrame:
        """Read the table, including this batch's uncommitted changes."""
        replacement = self._pending.get(table.name)
        if replacement is None:
            return self.stored(table)
        parents = filter(None, [self.lake.folder(table.name), replacement.staged_in])
        latest_paths = {
            name: f"{parent}/{name}"
            for parent in parents
            for name in Location(self.spark, parent).names()
        }
        return self._read(table, set(latest_paths.values()))

    def unseen_changes(
        self, table: MergedTable, consumer: MergedTable
    ) -> DataFrame | None:
        """Return the net changes to ``table`` since ``consumer``'s offset, if any, and advance the offset.

        A consumer with no offset yet receives the whole table as inserts.
        """
        offsets = self._seen.setdefault(consumer.name, {})
        offset = offsets.get(table.name, 0)
        latest = offsets[table.name] = (
            0 if table.name in self._given_up else self._versions.get(table.name, 0)
        )
        if offset == latest:
            return None
        if not offset:
            return as_inserts(self.current(table))
        folders = [
            self.lake.partition_folder(table.log_name, "version", n)
            for n in range(offset + 1, latest + 1)
        ]
        change_logs = self.spark.read.load(
            folders,
            "parquet",
            f"{table.schema}, change_type string",
            basePath=self.lake.folder(table.log_name),
        )
        return (
            net_changes(change_logs, table.keys, "version")
            if len(folders) > 1
            else change_logs.drop("version")
        )

    def merge(
        self,
        table: MergedTable,
        before: DataFrame,
        after: DataFrame,
        expand: Expansion | None = None,
    ) -> DataFrame:
        """Replace the stored rows ``before`` with ``after`` and return the change log.

        Only partitions with changed rows are rewritten. The log is saved as the next version of
        ``changes.<table>``, except for a new table, where it would duplicate the table.
        If ``expand`` is given, ``after`` is passed and shuffled in its compact form.
        """
        if not self.has(table):
            self.replace_partitions(
                table, [], after.select(*before.columns), expand=expand
            )
            return as_inserts(self.current(table))
        version = self._versions[table.name] + 1
        after = self.materialize(after) if expand else after
        changes = build_change_log(before, after, table.keys, expand)
        change_log = self.lake.replace_partition(
            table.log_name, "version", version, changes, compression=self._codec
        )
        partitions = self.partitions_of(table, change_log)
        if expand:
            self._apply_compact(table, partitions, change_log, after, expand)
        else:
            to_shuffle, to_copy = _split_rows_for_rewrite(
                self.stored(table, partitions), get_pre_images(change_log), table.keys
            )
            self.replace_partitions(
                table,
                partitions,
                apply_changes(to_shuffle, change_log, table.keys),
                to_copy,
            )
        return change_log

    def replace_partitions(
        self,
        table: MergedTable,
        partitions: Partitions,
        rows: DataFrame,
        in_place: DataFrame | None = None,
        expand: Expansion | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table if it is new, with ``rows`` and ``in_place``.

        Only ``rows`` is shuffled; ``in_place`` rows are written by the tasks that read them.
        ``expand`` is applied to both just before the write.
        """
        partition_column = table.partition_column
        is_new = not self.has(table)
        if table.name not in self._given_up:
            self.lake.require_layout(table.name, partition_column)
        if not is_new and not partitions:
            return
        if is_new and not table.partition_sql:
            self._id_blocks[table.name] = fit_id_blocks(rows, table.id_column)
        self._staged.append(staging := self.lake.staging_folder(table.name))
        sort_columns = [table.id_column] if table.id_column else []
        output_df = partition_and_sort(
            rows,
            partition_column,
            self.partition_sql(table),
            *sort_columns,
            in_place=in_place,
        )
        output_df = expand(output_df) if expand else output_df
        self.lake.write_folder(
            staging.qualified, output_df, partition_column, compression=self._codec
        )
        for empty_partition in {
            format_partition_name(partition_column, value) for value in partitions
        } - set(staging.names()):
            empty_frame(self.spark, table.schema).write.parquet(
                f"{staging.qualified}/{empty_partition}"
            )
        if is_new:
            # Merges ignore a new table until the journal lists it, so it can be moved into place before the commit.
            self.lake.swap_in(table.name, staging.qualified)
            self.lake.unregister(table.name)
        self._versions[table.name] = self._versions.get(table.name, 0) + 1
        self._given_up.discard(table.name)
        self._pending[table.name] = PartitionReplacement(
            table.name,
            table.schema,
            partition_column,
            None if is_new else staging.qualified,
        )

    def start_over(self, tables: Sequence[MergedTable]) -> None:
        """Invalidate these tables and the consumers of their change logs, so the next merge into each rebuilds it."""
        names = {table.name for table in tables}
        names |= {
            consumer
            for consumer, offsets in self._seen.items()
            if names & offsets.keys()
        }
        self._given_up |= names
        self._existing -= names
        self._seen = {
            consumer: offsets
            for consumer, offsets in self._seen.items()
            if consumer not in names
        }

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write an intermediate result to scratch storage for the duration of the batch."""
        path = self._scratch.new_path()
        rows.write.parquet(path, compression=self._codec)
        # Streaming micro-batches belong to a session with AQE disabled; reading back binds them to our session.
        return self.spark.read.schema(rows.schema).parquet(path)

    def commit(self) -> None:
        self._write_journal()
        self._complete_pending()

    def discard_staging(self) -> None:
        for folder in (self._scratch, *self._staged):
            folder.discard()

    def _apply_compact(
        self,
        table: MergedTable,
        partitions: Partitions,
        change_log: DataFrame,
        after: DataFrame,
        expand: Expansion,
    ) -> None:
        """Apply a change log, taking new rows from ``after``, whose compact form is much cheaper to shuffle."""
        replaced_keys = (
            get_pre_images(change_log)
            .select(*table.keys)
            .union(after.select(*table.keys))
        )
        to_shuffle, to_copy = _split_rows_for_rewrite(
            self.stored(table, partitions), replaced_keys, table.keys
        )
        partition_column = table.partition_column
        is_rewritten = col(partition_column).isin(partitions) | (
            isnull(partition_column) & lit(None in partitions)
        )
        incoming = after.withColumn(
            partition_column, expr(self.partition_sql(table))
        ).filter(is_rewritten)
        expanded = expand(
            incoming.hint("rebalance", partition_column).drop(partition_column)
        )
        unchanged = null_safe_join(to_shuffle, replaced_keys, table.keys, "left_anti")
        self.replace_partitions(
            table, partitions, unchanged, to_copy.unionByName(expanded)
        )

    def _partition_folders(self, folder: str) -> set[str]:
        return {f"{folder}/{name}" for name in Location(self.spark, folder).names()}

    def _places(self, table: MergedTable, partitions: Partitions) -> set[str]:
        return {
            self.lake.partition_folder(table.name, table.partition_column, value)
            for value in partitions
        }

    def _read(self, table: MergedTable, folders: set[str]) -> DataFrame:
        """Read partitions by path so that Spark skips file listing for all other partitions."""
        if not folders:
            return empty_frame(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(*sorted(folders))

    def _write_journal(self) -> None:
        self._journal.write_json(
            {
                "versions": self._versions,
                "id_blocks": self._id_blocks,
                "given_up": sorted(self._given_up),
                "seen": self._seen,
                "notes": self.notes,
                "pending": list(self._pending.values()),
            }
        )

    def _complete_pending(self) -> None:
        run_concurrently(
            self.spark,
            *[
                partial(self._complete, replacement)
                for replacement in self._pending.values()
            ],
        )
        self._pending = {}
        self._write_journal()

    def _complete(self, replacement: PartitionReplacement) -> None:
        if not self.lake.has_layout(replacement.table, replacement.partition_column):
            # A full refresh replaced the table after the batch was interrupted.
            return
        if replacement.staged_in:
            self.lake.swap_in(
                replacement.table, replacement.staged_in, by_partition=True
            )
        self.lake.register_partitions(
            replacement.table, replacement.schema, replacement.partition_column
        )


def _split_rows_for_rewrite(
    stored: DataFrame, replaced: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into those to shuffle, including all ``replaced`` rows, and those to copy as is."""
    files_per_partition = Counter(
        file.rpartition("/")[0] for file in stored.inputFiles()
    )
    if not files_per_partition:
        return stored, stored.filter("false")
    if max(files_per_partition.values()) <= MAX_LOOSE_FILES:
        return split_by_bloom_filter(stored, replaced, keys)
    in_small_file = col("_metadata.file_size") < SMALL_FILE_BYTES
    to_shuffle, to_copy = split_by_bloom_filter(
        stored.filter(~in_small_file), replaced, keys
    )
    return to_shuffle.unionByName(stored.filter(in_small_file)), to_copy
