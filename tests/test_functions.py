"""Tests for column expressions. The malformed values are synthetic."""

import csv
import itertools
from datetime import date
from decimal import Decimal
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit, size, transform

from tests.support import parse_utc_timestamp, create_df, rows_of
from tillhouse.functions.csv_line import (
    count_fields,
    may_be_header,
    split_fields,
    unquoted,
)
from tillhouse.functions.dates import date_key, month_range, seconds_between
from tillhouse.functions.keys import composite_key, surrogate_key
from tillhouse.functions.money import line_amount, to_price
from tillhouse.functions.text import lower_cased, title_cased, trimmed
from tillhouse.functions.values import read_bigint, read_int, read_price, read_time
from tillhouse.session import using_settings

VALID_INPUTS = {
    read_int: {" +7 ": 7, "-0": 0, "007": 7, "2147483647": 2**31 - 1},
    read_bigint: {"-9223372036854775808": -(2**63)},
    read_price: {
        "19.995": Decimal("20.00"),
        "-0.005": Decimal("-0.01"),
        " 3 ": Decimal(3),
        "0." + "4" * 60: Decimal("0.44"),
    },
    read_time: {
        " 2024-02-29 ": parse_utc_timestamp("2024-02-29"),
        "2026-01-31T23:59:59": parse_utc_timestamp("2026-01-31 23:59:59"),
    },
    trimmed: {"  a  b\t ": "a  b\t", "  ": ""},
    lower_cased: {" Ann@MAIL.example ": "ann@mail.example"},
    title_cased: {
        " ann O'NEIL-RAY ": "Ann O'neil-ray",
        "éast  end": "Éast  End",
        "a\tb\N{NO-BREAK SPACE}c": "A\tb\N{NO-BREAK SPACE}c",
    },
}
INVALID_INPUTS = {
    read_int: [
        "",
        " ",
        "two",
        "2.0",
        "1e3",
        "2147483648",
        "\t1",
        "1\n",
        "\N{ARABIC-INDIC DIGIT THREE}",
    ],
    read_bigint: ["9223372036854775808", "1L"],
    read_price: ["1,299.00", "NaN", ".5", "5.", "1e3", "9999999999.995", "9" * 60],
    read_time: [
        *["now", "2026", "2026-1-1", "2026-02-30"],
        *["2026-01-01 24:00:00", "2026-01-01 10:00", "2026-01-01 10:00:00Z"],
    ],
}


def evaluate_column_function(spark, function, values, data_type="string") -> dict:
    input_df = create_df(spark, [[value] for value in values], f"value {data_type}")
    return dict(rows_of(input_df.withColumn("result", function(col("value")))))


@pytest.mark.parametrize("function", VALID_INPUTS)
def test_valid_text_is_parsed_or_normalized(spark, function):
    expected = VALID_INPUTS[function] | {None: None}
    assert evaluate_column_function(spark, function, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", INVALID_INPUTS)
def test_invalid_text_parses_to_null(spark, function, ansi):
    with using_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_column_function(
            spark, function, INVALID_INPUTS[function]
        ) == dict.fromkeys(INVALID_INPUTS[function])


def test_prices_are_rounded_from_their_decimal_representation(spark):
    expected = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        1e13: None,
        float("inf"): None,
    }
    assert evaluate_column_function(spark, to_price, expected, "double") == expected


def test_max_line_amount_is_exact(spark):
    line_df = create_df(
        spark,
        [(2**31 - 1, Decimal("9999999999.99"))],
        "quantity int, price decimal(12,2)",
    )
    assert rows_of(line_df.select(line_amount(line_df.quantity, line_df.price))) == [
        ((2**31 - 1) * Decimal("9999999999.99"),)
    ]


def test_surrogate_and_composite_keys_hash_columns_as_strings(spark):
    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    input_df = create_df(
        spark,
        [(7, parse_utc_timestamp("2026-01-02 03:04:05")), (8, None), (None, None)],
        "id bigint, since timestamp",
    )
    assert rows_of(
        input_df.select("id", surrogate_key("id"), composite_key("id", "since"))
    ) == [
        (None, None, sha256_hex("")),
        (7, sha256_hex("7"), sha256_hex("7||2026-01-02 03:04:05")),
        (8, sha256_hex("8"), sha256_hex("8")),
    ]


def test_date_key_seconds_between_and_month_range(spark):
    timestamps_df = create_df(
        spark,
        [
            (
                parse_utc_timestamp("2026-03-01 00:00:00.250"),
                parse_utc_timestamp("2026-03-01"),
            )
        ],
        "later timestamp, earlier timestamp",
    )
    january = lit(date(2026, 1, 1))
    march = lit(date(2026, 3, 1))
    assert rows_of(
        timestamps_df.select(
            date_key("later"),
            seconds_between("earlier", "later"),
            seconds_between("later", "earlier"),
            size(month_range(january, march)),
            month_range(march, january),
        )
    ) == [(20260301, 0, -1, 3, None)]


def test_csv_splitting_matches_stdlib_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product('a", ', repeat=length)
    ]
    expected = {line: next(csv.reader([line])) for line in lines}
    assert (
        evaluate_column_function(
            spark, lambda line: transform(split_fields(line), unquoted), lines
        )
        == expected
    )
    assert evaluate_column_function(spark, count_fields, lines) == {
        line: len(fields) for line, fields in expected.items()
    }


def test_count_fields_handles_long_quoted_field(spark):
    line = '1,"' + 'a,""' * 100_000 + '",2'
    assert evaluate_column_function(spark, count_fields, [line]) == {line: 3}


def test_header_candidate_detection_ignores_case_quotes_and_padding(spark):
    expected = {
        "orderid,x": True,
        '" OrderID ",x': True,
        '"Order"ID': True,
        "1,OrderID": False,
        ",": False,
    }
    assert (
        evaluate_column_function(
            spark, lambda line: may_be_header(line, "OrderID"), expected
        )
        == expected
    )
