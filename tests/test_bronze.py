"""Tests for loading raw CSV and JSON files. The malformed files are synthetic."""

import json
import random

import pytest

from tests.support import (
    render_source_file,
    make_csv_header,
    sort_rows,
    get_max_partition_fraction,
    to_local_path,
    rows_of,
    write_files,
)
from tillhouse.entities import PRODUCTS, STORES
from tillhouse.plans.bronze import load_entity
from tillhouse.session import using_settings
from tillhouse.sources import csv_files, raw_scan
from tillhouse.sources.json_files import CHUNK_BYTES_SETTING, scan_json_folder

SWAPPED_COLUMNS_STORES_CSV = (
    "StoreID,StoreName,State,City,Region\n1,Depot,North,Oldtown,West"
)


def test_lines_are_loaded_or_quarantined_and_reload_overwrites_both_tables(lake):
    raw_dir = to_local_path(lake.raw_folder)
    write_files(
        raw_dir,
        {
            "stores/stores.csv": f'{make_csv_header(STORES)}\r\n x ," A, ""B"" ",,"",d\r\n2,short\r\n'
        },
    )
    load_entity(lake, STORES)
    assert rows_of(lake.read("bronze.stores"), *STORES.columns) == [
        (None, ' A, "B" ', None, None, "d")
    ]
    assert rows_of(lake.read("quarantine.stores")) == [
        ("stores/stores.csv", "stores", "too_few_fields", 2, "2,short")
    ]

    write_files(raw_dir, {"stores/stores.csv": SWAPPED_COLUMNS_STORES_CSV})
    load_entity(lake, STORES)
    assert lake.read("bronze.stores").isEmpty()
    assert rows_of(lake.read("quarantine.stores"), "reason", "raw_line") == [
        ("bad_header", None)
    ]


def test_invalid_files_are_rejected_when_paths_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw_scan, "MAX_BROADCAST_PATH_BYTES", 0)
    folder = write_files(tmp_path, {"stores/stores.csv": SWAPPED_COLUMNS_STORES_CSV})
    assert csv_files.scan_csv_folder(spark, folder, STORES).rows.isEmpty()


def test_large_csv_file_is_split_across_partitions(spark, tmp_path):
    text = (
        "\N{BYTE ORDER MARK}"
        + "\n" * 5_000
        + render_source_file(
            STORES, *[{"store_id": store_id} for store_id in range(1_000)]
        )
    )
    folder = write_files(
        tmp_path, {"stores/stores.csv": text, "stores/.stores.csv.crc": "stale"}
    )
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        stores_df = csv_files.scan_csv_folder(spark, folder, STORES).rows
        assert rows_of(stores_df, "store_id") == [
            (store_id,) for store_id in range(1_000)
        ]
        assert get_max_partition_fraction(stores_df) < 0.2


@pytest.mark.parametrize("piece_bytes", [1, 7, 500, 10**6])
def test_json_array_parsing_is_independent_of_chunk_size(spark, tmp_path, piece_bytes):
    rng = random.Random(4)
    edge_case_fragments = [
        '"',
        "\\",
        "\\" * 70,
        "},{",
        "]",
        ",",
        "[",
        "é",
        "\N{SHOPPING TROLLEY}",
    ]
    names = ["".join(rng.choices(edge_case_fragments, k=4)) for _ in range(40)]
    records = [
        {"Extra": [{}, {"b": [name]}], "ProductID": n, "ProductName": name}
        for n, name in enumerate(names)
    ]
    json_array = json.dumps(records, ensure_ascii=False)
    valid_files = {
        "line": json_array,
        "lines": json.dumps(records, indent=1) + "\n",
        "none": "[" + " " * 600 + "]",
    }
    invalid_files = {
        "cut_off": json_array[:-40],
        "open_end": json_array[:-1] + ",",
        "last_comma": json_array[:-1] + ",]",
        "first_comma": "[," + json_array[1:],
        "number": json_array[:-1] + ",1,{}]",
        "two_arrays": f"{json_array},{json_array}",
        "further_member": f'{json_array},"x":1',
        "second_records": f'{json_array},"records":{json_array}',
        "closed_twice": f'{json_array}],"x":[{json_array}',
        "leading_zero": json_array[:-1] + ',{"Price":01}]',
        "number_as_name": json_array[:-1] + ",{1:2}]",
        "stray_quote": '["' + json_array[1:],
        "wrapped": f'{{"products": {json_array}, "count": 40}}',
    }
    format_path = "products/products_{}.json".format
    folder = write_files(
        tmp_path,
        {
            format_path(name): text
            for name, text in (valid_files | invalid_files).items()
        },
    )

    with using_settings(spark, {CHUNK_BYTES_SETTING: str(piece_bytes)}):
        scan = scan_json_folder(spark, folder, PRODUCTS)
    assert rows_of(scan.rows, "product_id", "product_name") == sort_rows(
        [*enumerate(names)] * 2
    )
    assert dict(rows_of(scan.files)) == {
        format_path(name): name in valid_files for name in valid_files | invalid_files
    }


@pytest.mark.parametrize("piece_bytes", [16, 10**6])
def test_json_type_mismatches_affect_only_their_field_and_preserve_literal_text(
    spark, tmp_path, piece_bytes
):
    text = r"""[
        {"ProductID": 1, "Price": {"a": 1, "a": 2}, "ProductName": 1.10, "Category": 1e3},
        {"ProductID": "2", "Price": "5", "ProductName": 12345678901234567890.12, "Category": [-0.50, {"a": true}]},
        {"ProductID": 3.0, "Price": 1E2, "ProductName": "a\": 1.10, \\", "Category": false},
        {"ProductID": 9223372036854775808, "Price": -7, "ProductName": "8", "Category": null}
    ]"""
    with using_settings(spark, {CHUNK_BYTES_SETTING: str(piece_bytes)}):
        products_df = scan_json_folder(
            spark, write_files(tmp_path, {"products/products.json": text}), PRODUCTS
        ).rows
    assert rows_of(products_df, "product_name", "product_id", "price", "category") == [
        ("1.10", 1, None, "1e3"),
        ("12345678901234567890.12", None, None, '[-0.50,{"a":true}]'),
        ("8", None, -7.0, None),
        ('a": 1.10, \\', None, 100.0, "false"),
    ]


def test_loads_json_element_much_larger_than_chunk_size(spark, tmp_path):
    text = render_source_file(PRODUCTS, {}, {"product_name": "x" * 25_000_000})
    products_df = scan_json_folder(
        spark, write_files(tmp_path, {"products/products.json": text}), PRODUCTS
    ).rows
    assert rows_of(products_df.selectExpr("length(product_name)")) == [
        (4,),
        (25_000_000,),
    ]


def test_large_json_array_is_split_across_partitions(spark, tmp_path):
    text = render_source_file(
        PRODUCTS, *[{"product_id": product_id} for product_id in range(1_000)]
    )
    with using_settings(spark, {CHUNK_BYTES_SETTING: "2000"}):
        products_df = scan_json_folder(
            spark, write_files(tmp_path, {"products/products.json": text}), PRODUCTS
        ).rows
    assert get_max_partition_fraction(products_df) < 0.2
