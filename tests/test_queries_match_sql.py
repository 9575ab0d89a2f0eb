"""Test that every query expressible in SQL returns exactly the same result as its reference SQL."""

import uuid

import pytest

from tests.support import assert_matches_sql, rows_of
from tillhouse.catalog import QUERIES
from tillhouse.plain_sql import list_sql_names

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if name in list_sql_names()]
BRONZE_LOADS = {
    "bronze_customers": "loaded_customers",
    "bronze_products": "loaded_products",
    "bronze_stores": "loaded_stores",
    "bronze_orders": "loaded_orders",
    "stream_bronze_orders": "loaded_orders",
}


@pytest.mark.parametrize("name", BRONZE_LOADS)
def test_bronze_load_matches_reference_sql_with_one_ingest_timestamp_per_file(
    on_each_export, name
):
    def check_bronze_load(spark, export):
        bronze_df = QUERIES[name](spark, str(export))
        assert_matches_sql(
            bronze_df.drop("ingest_timestamp"), export, BRONZE_LOADS[name]
        )
        file_timestamps = set(rows_of(bronze_df, "source_file", "ingest_timestamp"))
        assert len(file_timestamps) == len(dict(file_timestamps))
        assert None not in dict(file_timestamps).values()

    on_each_export(check_bronze_load)
