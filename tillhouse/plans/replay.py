"""Replay CSV files quarantined for schema drift: reordered, added or missing columns.

The regular load maps columns by position, so it rejects these files. A replay maps them by name. It is a separate step
because a changed header may also indicate changed content, which should be reviewed first.
"""

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.entities import CSV_ENTITIES, Entity
from tillhouse.operators.frames import null_safe_join, union_all
from tillhouse.operators.skew import salted_join
from tillhouse.plans.bronze import with_ingest_timestamp
from tillhouse.plans.gold import refresh_gold
from tillhouse.plans.silver import CURRENT_STATE_BUILDERS
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import scan_csv_by_name
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw_scan import RawScanResult, filter_by_files
from tillhouse.sources.scratch import materialize


def replay_quarantine(lake: Lake) -> DataFrame:
    """Load a refreshed lake's quarantined files whose columns can be mapped by name, and update silver and gold.

    Returns each attempted ``file_path`` and whether it was ``accepted``. Raw files are never modified. The
    quarantine is updated last, so an interrupted replay is safe to retry, and rerunning a completed one is a no-op.
    """
    scans = run_concurrently(
        lake.spark, *[partial(_scan_rejected, lake, entity) for entity in CSV_ENTITIES]
    )
    entity_scans = zip(CSV_ENTITIES, scans, strict=True)
    recovered = [
        (entity, scan)
        for entity, scan in entity_scans
        if not scan.files.filter("accepted").isEmpty()
    ]
    if recovered:
        run_concurrently(
            lake.spark,
            *[partial(_merge_recovered_rows, lake, *pair) for pair in recovered],
        )
        refresh_gold(lake)
        run_concurrently(
            lake.spark,
            *[partial(_release_from_quarantine, lake, *pair) for pair in recovered],
        )
    return union_all(scan.files for scan in scans)


def _scan_rejected(lake: Lake, entity: Entity) -> RawScanResult:
    lake.require_layout(f"bronze.{entity.name}", None)
    rejected_df = lake.read(f"quarantine.{entity.name}").filter("reason = 'bad_header'")
    return scan_csv_by_name(rejected_df, lake.raw_folder, entity)


def _merge_recovered_rows(lake: Lake, entity: Entity, scan: RawScanResult) -> None:
    """Add the recovered rows to bronze, and recompute the silver records for the affected keys."""
    bronze = f"bronze.{entity.name}"
    silver = f"silver.{entity.name}"
    keys = [entity.id_column]
    rows = with_ingest_timestamp(scan.rows)
    files = scan.files.filter("accepted")
    if filter_by_files(lake.read(bronze), files, column="source_file").isEmpty():
        lake.append(bronze, rows)
    else:
        # An interrupted replay already wrote some or all of these rows, so replace them to avoid duplicates.
        lake.replace(
            bronze,
            union_all(
                [
                    filter_by_files(
                        lake.read(bronze), files, "left_anti", "source_file"
                    ),
                    rows,
                ]
            ),
        )
    affected_ids = materialize(rows.select(*keys).distinct())
    updates = CURRENT_STATE_BUILDERS[entity](
        salted_join(
            lake.read(bronze), affected_ids, keys, "left_semi", nulls_match=True
        )
    )
    lake.replace(
        silver,
        null_safe_join(lake.read(silver), affected_ids, keys, "left_anti").unionByName(
            updates
        ),
    )


def _release_from_quarantine(lake: Lake, entity: Entity, scan: RawScanResult) -> None:
    table = f"quarantine.{entity.name}"
    lake.replace(
        table,
        filter_by_files(lake.read(table), scan.files, "left_anti").unionByName(
            scan.refused
        ),
    )
