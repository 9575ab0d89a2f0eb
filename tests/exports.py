"""Small synthetic test exports with far more data quality issues than real ones."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_csv_header
from tillhouse.entities import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS, STORES, Entity

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
_PACKED_FILES_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "file_bytes": pa.binary(),
    }
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_INVALID_TIMESTAMPS = [
    None,
    "",
    " ",
    "N/A",
    "2026-02-30",
    "2026-01-01 24:00:00",
    "2026-1-1",
    "0000-01-01",
    "2026-03-01\n",
]
_LOCATION_VALUES = [
    "north",
    " NORTH ",
    "North\t",
    "new  town",
    "o'neil-ray",
    "ÉAST",
    "",
    " ",
    None,
]
_VALUES_BY_COLUMN = {
    "quantity": [
        "1",
        "1",
        "2",
        " 3 ",
        "+4",
        "5",
        "0",
        "-1",
        "2.5",
        "two",
        "2147483647",
        "2147483648",
        "",
        None,
    ],
    "unit_price": [
        "10",
        "10.00",
        "19.995",
        " 7.5",
        "250",
        "0.004",
        "-1",
        "9999999999.99",
        "1e3",
        ".5",
        "NaN",
        None,
    ],
    "order_status": [
        "Pending",
        "confirmed",
        " SHIPPED ",
        "Delivered",
        "Cancelled",
        "on hold",
        "",
        None,
    ],
    "price": [
        10.0,
        19.995,
        1.005,
        7.5,
        0.004,
        0.0,
        -0.0,
        -3.0,
        1e13,
        float("nan"),
        float("inf"),
        None,
    ],
    "supplier_id": [1, 2, None],
    "email": [f"user{number}@mail.example" for number in range(90)]
    + [" USER1@mail.example", "n/a", "", None] * 8,
    "customer_name": ["Ann", " Ann", "ann", 'Bo, "Jr"', "", None],
    "product_name": ["Lamp", "Lamp ", "Zébra", None],
    "store_name": ["Depot", "depot", None],
}
_ID_RANGES = {"order_id": 260, "customer_id": 30, "product_id": 9, "store_id": 5}


def write_export(
    folder: Path,
    feeds: dict[Entity, list[dict]],
    source_files: dict[str, bytes],
    landed_files: dict[str, bytes],
) -> Path:
    for entity in ENTITIES:
        columns = {
            field.column: _ARROW_TYPES[field.data_type] for field in entity.fields
        }
        schema = pa.schema(
            columns
            | {"source_file": pa.string(), "ingest_timestamp": pa.timestamp("us")}
        )
        pq.write_table(
            pa.Table.from_pylist(feeds.get(entity, []), schema),
            folder / f"{entity.feed}.parquet",
        )
    for table, files in (
        ("source_files", source_files),
        ("landed_files", landed_files),
    ):
        mtimes = [
            datetime(2026, 1, 1) + timedelta(days=len(path) % 3) for path in files
        ]
        pq.write_table(
            pa.table([list(files), mtimes, list(files.values())], _PACKED_FILES_SCHEMA),
            folder / f"{table}.parquet",
        )
    return folder


def write_empty_export(folder: Path) -> Path:
    return write_export(folder, {}, {}, {})


def write_edge_case_export(folder: Path, seed: int = 1) -> Path:
    """Write an export with nulls, ties, duplicates, invalid values, a hot key (~30% of rows) and malformed files."""
    rng = random.Random(seed)
    feeds = {}
    for entity, row_count in {
        ORDERS: 1200,
        CUSTOMERS: 120,
        PRODUCTS: 80,
        STORES: 8,
    }.items():
        rows = [_random_record(entity, rng) for _ in range(row_count)]
        duplicates = rng.choices(rows, k=row_count // 8)
        feeds[entity] = (
            rows + duplicates + [row | _random_lineage(rng) for row in duplicates]
        )
    source_files = _build_edge_case_files()
    landed_files = {
        "orders/orders_1.csv": source_files["orders/orders_1.csv"].replace(
            b"Pending", b"Shipped"
        ),
        "orders/orders_.csv": source_files["orders/orders_.csv"],
        "orders/orders_swapped.csv": source_files["orders/orders_1.csv"],
        "orders/orders_gone.csv": source_files["orders/orders_1.csv"],
        "orders/orders_header.csv": b"Order",
        "../outside.csv": b"refused",
    }
    return write_export(folder, feeds, source_files, landed_files)


def _random_record(entity: Entity, rng: random.Random) -> dict:
    return {
        column: _random_value(column, rng) for column in entity.columns
    } | _random_lineage(rng)


def _random_lineage(rng: random.Random) -> dict:
    day_offset = rng.choice([0, 1, 45, 120, 122, 122, 150, 183])
    ingested_at = datetime(2026, 3, 1) + timedelta(
        days=day_offset, microseconds=rng.choice([0, 0, 250_000])
    )
    return {
        "source_file": f"delivery_{day_offset}_{rng.randrange(12)}.csv",
        "ingest_timestamp": ingested_at,
    }


def _random_value(column: str, rng: random.Random):
    if column in _ID_RANGES:
        base_id = rng.randrange(_ID_RANGES[column])
        return rng.choices([1, base_id, base_id * 40_000 - 3, None], [30, 55, 10, 5])[0]
    if not column.endswith("_date"):
        return rng.choice(_VALUES_BY_COLUMN.get(column, _LOCATION_VALUES))
    if rng.random() < 0.1:
        return rng.choice(_INVALID_TIMESTAMPS)
    timestamp = datetime(2025, 6, 30) + timedelta(
        days=16 * rng.randrange(27), seconds=rng.choice([0, 0, 86_399])
    )
    return timestamp.strftime(
        rng.choice(["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", " %Y-%m-%d "])
    )


def _build_edge_case_files() -> dict[str, bytes]:
    header = make_csv_header(ORDERS)
    order_row = "{},1,1,1,2026-01-10 12:00:00,2,10.00,Pending,2026-01-11"
    products = [
        {
            "ProductID": 1,
            "ProductName": 'Lamp "é"',
            "Category": "home",
            "Price": 9.995,
            "UpdatedDate": "2025-01-01",
        },
        {
            "Price": "12",
            "ProductID": "2",
            "ProductName": 7,
            "Category": True,
            "SubCategory": [1, 2],
            "Extra": {},
        },
        {
            "ProductID": 3.0,
            "Price": 4,
            "SupplierID": 2**63,
            "productname": "wrong case",
            "Category": None,
        },
        {},
    ]
    text_files = {
        "orders/orders_1.csv": "\r\n".join(
            [
                header,
                order_row.format(1),
                order_row.format(1),
                "",
                "  ",
                order_row.format(" +2 "),
                "",
            ]
        ),
        "orders/orders_.csv": "\n".join(
            [
                _BYTE_ORDER_MARK,
                " ",
                header.lower(),
                order_row.format(3),
                header.lower(),
                header,
                "\t",
                "1,2",
            ]
        ),
        "orders/orders_a b+%20é[1].csv": f'" OrderID"{header[7:]}\n{order_row.format("x")},\n{order_row.format(2**63)}\n',
        "orders/orders_10:00.csv": f'"Order"{header[5:]}\n1,2\n1,2\n{order_row.format("OrderID")}\nOrderID,2\n',
        "orders/orders_quotes.csv": f'{header}\n4,"",1,1,"a,""b""",2"x,"1"0,a\rb,"open, still\n5,1,1,1,"open,1,1,a,b\n',
        "orders/orders_endings.csv": "\r\n".join(
            [
                header,
                header,
                "\r",
                *[
                    f"11,1,1,1,a,b,c,d,{last}"
                    for last in ("", '""', '"x"', '"open', "x\r")
                ],
                "",
            ]
        ),
        "orders/orders_swapped.csv": header.replace(
            "ProductID,StoreID", "StoreID,ProductID"
        )
        + "\n"
        + order_row.format(6),
        "orders/orders_twice.csv": f"{header},OrderID,Channel\n",
        "orders/orders_bare.csv": order_row.format(7),
        "orders/orders_header.csv": header,
        "orders/orders_empty.csv": "",
        "orders/orders_mark.csv": _BYTE_ORDER_MARK,
        "orders/orders_blank.csv": " \n\n  \r\n",
        "orders/year=2025/orders_1.csv": f"{header}\n{order_row.format(8)}",
        "orders/orders_folder.csv/orders/orders_1.csv": f"{header}\n{order_row.format(9)}",
        "orders/ORDERS_9.csv": f"{header}\n{order_row.format(10)}",
        "orders/.keep": "",
        "_notes/a.txt.gz": "not compressed at all",
        "customers/customers_1.csv": f'{make_csv_header(CUSTOMERS)}\n1," Ann ",A@mail.example,,north,2025-01-01,2025-01-01\n',
        "stores/stores.csv": f"{make_csv_header(STORES)}\n1,Depot,a,b,west\n,,,,\n2,short\n",
        "products/products.json": json.dumps(products, indent=1),
        "products/products_none.json": " [] ",
        "products/products_cut.json": json.dumps(products)[:-9],
        "products/products_object.json": json.dumps(products[0]),
        "products/products_mixed.json": json.dumps([products[0], 1]),
        "products/products_null.json": "[null]",
        "products/products_trailing.json": json.dumps(products) + " []",
        "products/products_empty.json": "",
        "/absolute.csv": "refused",
        "orders/../orders_2.csv": "refused",
        "orders//orders_2.csv": "refused",
    }
    binary_files = {
        "assets/logo 1.bin": bytes(range(256)),
        "products/products_latin.json": b'[{"ProductName": "\xe9"}]',
    }
    return {path: text.encode() for path, text in text_files.items()} | binary_files
