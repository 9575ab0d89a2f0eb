"""Tests for table storage, control files and scratch space."""

from types import SimpleNamespace

import pytest

from tests.support import feed, get_file_mtimes, to_local_path, rows_of
from tillhouse.entities import STORES
from tillhouse.incremental.merges import merge_entities
from tillhouse.plans.drills import PlannedStop, with_failing_partition
from tillhouse.session import run_concurrently, using_settings
from tillhouse.sources import scratch
from tillhouse.sources.lake import TABLE_FORMAT_SETTING, Lake
from tillhouse.sources.storage import Location


def test_replacing_table_overwrites_schema(spark, lake):
    lake.replace("silver.things", spark.range(3))
    lake.replace("silver.things", spark.sql("SELECT 'a' AS name"))
    assert rows_of(spark.table(f"{lake.name}_silver.things")) == [("a",)]
    assert rows_of(spark.read.parquet(f"{lake.root}/silver/things")) == [("a",)]


@pytest.mark.parametrize("partition_column", [None, "part"])
def test_failed_write_keeps_existing_table_readable_by_name_and_path(
    spark, lake, partition_column
):
    def fail_validation(staged_df):
        raise PlannedStop(f"{staged_df.count()} rows")

    old_df = spark.sql("SELECT 'old' AS name, 1 AS part")
    new_df = spark.range(9).selectExpr("id", "int(id % 2) AS part")
    lake.replace("silver.things", old_df, partition_column)
    with pytest.raises(Exception, match="broke off"):
        lake.replace("silver.things", with_failing_partition(new_df), partition_column)
    with pytest.raises(PlannedStop, match="9 rows"):
        lake.replace("silver.things", new_df, partition_column, verify=fail_validation)
    for df in (
        spark.table(f"{lake.name}_silver.things"),
        spark.read.parquet(lake.folder("silver.things")),
    ):
        assert rows_of(df) == [("old", 1)]
    assert not list(
        to_local_path(lake.editions_folder("silver.things")).glob("*/*.parquet")
    )


def test_partition_is_overwritten_only_on_successful_write(spark, lake):
    def read_rows():
        return rows_of(spark.read.parquet(lake.folder("bronze.things")), "part", "id")

    lake.replace_partition("bronze.things", "part", 1, spark.range(1))
    lake.replace_partition("bronze.things", "part", 2, spark.range(1))
    with pytest.raises(Exception, match="broke off"):
        lake.replace_partition(
            "bronze.things", "part", 2, with_failing_partition(spark.range(9))
        )
    assert read_rows() == [(1, 0), (2, 0)]
    assert rows_of(
        lake.replace_partition("bronze.things", "part", 2, spark.range(5, 7))
    ) == [(5,), (6,)]
    assert read_rows() == [(1, 0), (2, 5), (2, 6)]


def test_tables_are_readable_under_new_catalog_name(spark, lake):
    lake.replace("silver.things", spark.range(2))
    merge_entities(lake, {STORES: feed(spark, STORES, {})})
    reopened_lake = Lake(spark, lake.root, f"{lake.name}_again")
    assert rows_of(reopened_lake.read("silver.things")) == [(0,), (1,)]
    assert rows_of(reopened_lake.read("gold.dim_store"), "store_name") == [("Depot",)]


def test_rejects_duplicate_lake_name(spark, lake, tmp_path):
    lake.replace("silver.things", spark.range(1))
    with pytest.raises(ValueError, match="another name"):
        Lake(spark, str(tmp_path / "other"), lake.name).replace(
            "silver.things", spark.range(2)
        )


@pytest.mark.parametrize("table", ["things", "silver...", "silver.a/b", "raw.orders"])
def test_rejects_unsafe_table_names(spark, lake, table):
    with pytest.raises(ValueError, match="not a valid table name"):
        lake.replace(table, spark.range(1))


def test_non_parquet_format_supports_overwrite_but_not_merge(spark, lake):
    with using_settings(spark, {TABLE_FORMAT_SETTING: "orc"}):
        orc_lake = Lake(spark, lake.root, lake.name)
    orc_lake.replace("silver.things", spark.range(1))
    assert rows_of(spark.read.orc(lake.folder("silver.things"))) == [(0,)]
    with pytest.raises(ValueError, match="need Parquet"):
        merge_entities(orc_lake, {})


def test_control_file_recovers_from_interrupted_write(spark, tmp_path):
    control_file = Location(spark, str(tmp_path / "progress.json"))
    # Simulate a write interrupted halfway through, then one interrupted just before the commit.
    (tmp_path / "progress.json.draft").write_text('{"half')
    assert control_file.read_json() is None
    (tmp_path / "progress.json.draft").write_text('{"step": 1}')
    assert control_file.read_json() == {"step": 1}
    control_file.write_json({"step": 2})
    assert control_file.read_json() == {"step": 2}


def test_release_scratch_deletes_only_scratch_data(spark, awkward_export):
    scratch_lake = Lake.in_scratch(spark)
    scratch_lake.attach(
        "bronze.stores",
        str(awkward_export / "store_feed.parquet"),
        STORES.bronze_schema,
    )
    scratch_lake.replace("silver.things", spark.range(1))
    checkpoint_root = Location(spark, scratch.get_checkpoint_root(spark))
    assert scratch_lake.root.startswith(checkpoint_root.qualified)
    export_mtimes = get_file_mtimes(awkward_export)

    scratch.release_scratch(spark)
    assert not to_local_path(scratch_lake.root).exists()
    assert not spark.catalog.listDatabases(f"{scratch_lake.name}*")
    assert checkpoint_root.exists()
    assert get_file_mtimes(awkward_export) == export_mtimes


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope(spark):
        scratch.materialize(spark.range(2), path := scratch.new_scratch_path(spark))
    assert not to_local_path(path).parent.exists()
    assert scratch.materialize(outer_df).count() == 1


def test_cluster_requires_explicit_checkpoint_directory():
    def make_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_checkpoint_root(
            make_cluster_session({scratch.CHECKPOINT_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="all executors share"):
        scratch.get_checkpoint_root(make_cluster_session({}))


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
