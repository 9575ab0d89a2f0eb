"""Tests for the CLI commands, in the order a new user would run them."""

import pytest

from tests.support import feed, rows_of, make_minimal_source, write_files
from tillhouse.catalog import QUERIES
from tillhouse.cli import main
from tillhouse.entities import ORDERS, STORES


@pytest.fixture
def run(lake, capsys):
    def run_cli(*args: str) -> str:
        main(["--lake-name", lake.name, *args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def source(tmp_path) -> str:
    return write_files(
        tmp_path / "source", make_minimal_source() | {"notes.txt": "no load reads this"}
    )


def test_lists_all_queries_with_descriptions(run):
    descriptions = dict(line.split(": ", 1) for line in run("queries").splitlines())
    assert descriptions.keys() == QUERIES.keys()


def test_builds_and_publishes_lake_layer_by_layer(spark, run, lake, source):
    assert "notes.txt" in run("manifest", source, lake.root)
    assert "stores/stores.csv" in run("query", "csv_header_check", source)
    run("land", source, lake.root)
    for command in ("bronze", "silver", "gold", "placeholders"):
        run(command, lake.root)
    for command in ("publish", "snapshot"):
        run(command, lake.root, "--schema", lake.name)
        assert spark.table(f"{lake.name}.fact_sales").count() == 2


def test_reports_read_updated_lake_and_write_marts(spark, run, lake, source, tmp_path):
    assert "insert" in run("update", source, lake.root)
    run("query", "sales_wide_export", lake.root, "--into", lake.root)
    assert rows_of(lake.read("marts.sales_wide"), "order_id", "customer_name") == [
        (1, "Ann"),
        (2, "Ann"),
    ]

    output_dir = str(tmp_path / "audit")
    run(
        "query",
        "star_integrity_audit",
        lake.root,
        "--cutoff",
        "2000-01-01",
        "--output",
        output_dir,
    )
    assert rows_of(spark.read.parquet(output_dir), "dangling_facts") == [(2,)] * 4


def test_streams_stop_after_processing_available_data(
    spark, run, lake, source, tmp_path
):
    run("land", source, lake.root, "--changes-only")
    run("watch", lake.root, "orders")
    assert lake.read("bronze.orders").count() == 2

    for entity, table in ((STORES, "stores"), (ORDERS, "region-sales")):
        feed(spark, entity, {}).write.parquet(str(tmp_path / table))
        run("stream", str(tmp_path / table), lake.root, table)
    assert rows_of(lake.read("gold.daily_region_sales"), "region", "orders") == [
        ("West", 1)
    ]


def test_missing_folder_is_reported_and_not_created(run, tmp_path):
    missing_dir = tmp_path / "mistyped"
    for command in (["gold"], ["query", "sales_cube"]):
        with pytest.raises(SystemExit, match="no folder at .*mistyped"):
            run(*command, str(missing_dir))
    assert not missing_dir.exists()


def test_unsupported_query_option_is_rejected(run, lake):
    with pytest.raises(SystemExit, match="takes no cutoff"):
        run("query", "sales_cube", lake.root, "--cutoff", "2026-01-01")
