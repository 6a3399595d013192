"""Tests for JSON encoding, decoding and validation. Malformed payloads are synthetic."""

import json

import pytest
from pyspark.sql.functions import col

from chartrhyme.operators.messages import validate
from chartrhyme.plans.bars import snapshot_message_export
from chartrhyme.plans.sql import build_statement
from chartrhyme.sources.wide_json import decode_objects, encode_object, unpivot_wide
from tests.support import create_df, collect_sorted_rows

A = '{"2": 20, "symb": "A", "1": 10}'
B = '{"1": 1.5, "2": "2e1", "symb": "B"}'


def create_files_df(spark, payloads, column="payload"):
    return create_df(spark, f"file_id long, {column} string", list(enumerate(payloads)))


def collect_decoded_rows(spark, payloads, *columns):
    return collect_sorted_rows(
        decode_objects(create_files_df(spark, payloads), "payload"), "file_id", *columns
    )


def test_all_layouts_decode_to_same_objects(spark):
    layouts = [
        f"{A},{B}",
        f"{A}\n{B}\n",
        f"{A} \r\n\r\n {B}",
        f"{A},\n{B}",
        f"\n[ {A} ,\n{B}]\n",
    ]
    expected_rows = [(0, "A", ["1", "2"], [10, 20]), (1, "B", ["1", "2"], [1.5, 20])]
    assert collect_decoded_rows(
        spark, layouts, "object_pos", "symb", "ts", "price"
    ) == [(i, *row) for i in range(len(layouts)) for row in expected_rows]


def test_malformed_payload_yields_no_objects(spark):
    malformed = [None, "", " \n", "[]", "null", "7", "no json", A[:-1], f"{A},{B[:9]}"]
    malformed += [
        f"{A},",
        f",{A}",
        f"{A}{B}",
        f"{A} {B}",
        f"{A} x",
        f"{A}]",
        f"{A}],[{B}",
    ]
    malformed += [
        f"[{A}",
        f"[{A}] x",
        f"[{A}],[{B}]",
        f"[{A}]]",
        f"[{A}\n{B}]",
        f"[[{A}]]",
    ]
    malformed += [
        f"[{A},null]",
        f"[{A},3]",
        f'[{A},""]',
        f"{A},null",
        '{"1": NaN}',
        "{'symb': 'A'}",
    ]
    malformed += ['{"1": 01}', '{"1": 1,}', '{"symb": "a}\n{b"}']
    assert collect_decoded_rows(spark, malformed, "object_pos") == [
        (i, None) for i in range(len(malformed))
    ]


def test_only_finite_json_numbers_parse_as_prices(spark):
    valid = {
        "0": 0,
        "-7": -7,
        "25e-1": 2.5,
        '"12"': 12,
        '"-1.5E2"': -150,
        "1" + "0" * 30: 1e30,
    }
    invalid = [
        "null",
        "true",
        "[1]",
        '{"a": 1}',
        "1e999",
        '""',
        '"n/a"',
        '"NaN"',
        '"Infinity"',
    ]
    invalid += [
        '" 5"',
        '"5\\n"',
        '"+5"',
        '"05"',
        '"5."',
        '".5"',
        '"5d"',
        '"0x10"',
        '"1e999"',
    ]
    prices = valid | dict.fromkeys(invalid)
    actual = collect_decoded_rows(
        spark, [f'{{"1": {text}, "symb": "A"}}' for text in prices], "symb", "price"
    )
    assert actual == [(i, "A", [price]) for i, price in enumerate(prices.values())]


def test_object_requires_exactly_one_string_symbol(spark):
    valid = {'"7"': "7", '"true"': "true", '" a "': " a ", '"\\uac00\\""': '가"'}
    invalid = [
        "7",
        "true",
        "null",
        '""',
        '["A"]',
        '"A", "symb": "A"',
        "1e999",
        '{"a": 1, "a": 2}',
    ]
    symbols = valid | dict.fromkeys(invalid)
    payloads = [f'{A},{{"symb": {text}}},{B}' for text in symbols]
    assert collect_decoded_rows(spark, payloads, "object_pos", "symb") == [
        (i, pos, symb)
        for i, middle_symbol in enumerate(symbols.values())
        for pos, symb in enumerate(["A", middle_symbol, "B"])
    ]


def test_validation_reports_first_failed_check(spark):
    payloads = {
        "{}": "no_symbol",
        '{"1": "x", "1": 2, "3": 3, "symb": "A"}': "repeated_label",
        '{"1": "x", "symb": "A"}': "wrong_length",
        '{"1": "x", "2": 2, "symb": "A"}': "bad_price",
        '{"1": 0, "2": -2, "symb": "A"}': "accepted",
        "{": "malformed",
    }
    validated_df = validate(create_files_df(spark, payloads), rt_size=2)
    assert collect_sorted_rows(validated_df, "file_id", "verdict") == list(
        enumerate(payloads.values())
    )


def test_encoding_round_trips_symbol_and_prices(spark):
    row = ('{"가\\}', ["1", "2", "3"], [0.1 + 0.2, 1.2e7, 5e-324])
    bars_df = create_df(
        spark, "symb string, ts array<string>, price array<double>", [row]
    )
    encoded_df = bars_df.select(
        encode_object(*map(col, bars_df.columns)).alias("payload")
    )
    assert collect_sorted_rows(
        decode_objects(encoded_df, "payload"), *bars_df.columns
    ) == [row]


def test_wide_table_unpivots_to_bars(spark):
    rows = [(10, "1.5", "A"), (None, "NaN", "B"), (3, "4", None)]
    wide_df = create_df(spark, "`2024.01` long, `2024.02` string, symb string", rows)
    assert collect_sorted_rows(unpivot_wide(wide_df)) == [
        ("A", "2024.01", 10.0),
        ("A", "2024.02", 1.5),
    ]


def test_only_non_empty_json_strings_parse_as_symbols(spark):
    valid = ["A", "005930", "7", "-1", "true", "null", "Infinity", "{}", " A"]
    invalid = [
        "7",
        "0",
        "-0.5",
        "1e999",
        "-1e999",
        "true",
        "false",
        "null",
        "{}",
        '["A"]',
        '""',
    ]
    values = [*(f'"{text}"' for text in valid), *invalid]
    payloads_df = create_df(
        spark, "n int, body string", list(enumerate(f'{{"symb":{v}}}' for v in values))
    )
    symbols = [
        symb
        for _, symb in collect_sorted_rows(
            decode_objects(payloads_df, "body"), "n", "symb"
        )
    ]
    assert symbols == valid + [None] * len(invalid)
