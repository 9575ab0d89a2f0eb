import os
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.exports import write_edge_case_export, write_empty_export
from tillhouse.operators.skew import MIN_SLICE_ROWS_SETTING
from tillhouse.session import build_session, run_concurrently, use_utc, using_settings
from tillhouse.sources.json_files import CHUNK_BYTES_SETTING
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import release_scratch

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_SLICE_CONF = NO_BROADCAST_CONF | {MIN_SLICE_ROWS_SETTING: "2"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    release_scratch(session)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder with the exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return an empty lake whose path needs escaping in both URIs and SQL."""
    return Lake(
        spark, str(tmp_path / "Zoé's 100% lake"), f"test_{uuid.uuid4().hex[:8]}"
    )


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory) -> Path:
    return write_edge_case_export(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def on_each_export(spark, data_dir, awkward_export, tmp_path_factory) -> Callable:
    """Return a runner that calls ``check(session, folder)`` concurrently on standard, edge-case and empty exports."""
    small_slice_session = use_utc(spark.newSession())
    for key, value in (SMALL_SLICE_CONF | {CHUNK_BYTES_SETTING: "64"}).items():
        small_slice_session.conf.set(key, value)
    exports = [
        (spark, data_dir / "sf0.01"),
        (small_slice_session, awkward_export),
        (
            use_utc(spark.newSession()),
            write_empty_export(tmp_path_factory.mktemp("empty")),
        ),
    ]
    return lambda check: run_concurrently(
        spark, *[partial(check, *export) for export in exports]
    )


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Lower the minimum slice size so that small datasets trigger skew handling."""
    with using_settings(spark, SMALL_SLICE_CONF):
        yield


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_way(request) -> None:
    """Run a test with and without skew handling."""
    if request.param == "sliced keys":
        request.getfixturevalue("tiny_slices")


@pytest.fixture
def plain_shuffles(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE (including partition coalescing) to mimic large-table plans."""
    with using_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        yield
