"""Tests for column expressions on edge-case inputs. The malformed inputs are synthetic."""

from contextlib import suppress
from datetime import date
from itertools import product

from pyspark.sql import functions as F

from gaugeline.functions import buckets, calldata, numbers, strict_json
from gaugeline.operators.calls import decode_calls
from tests.folders import MIDNIGHT


def evaluate_expression(spark, expression, inputs, data_type="string") -> dict:
    """Evaluate ``expression`` with the inputs as column ``text`` and return results by input."""
    values = F.lit(list(inputs)).cast(f"array<{data_type}>")
    df = spark.range(1).select(F.explode(values).alias("text"))
    return dict(df.select("text", expression).collect())


def abi_word(value: int) -> str:
    return f"{value:064x}"


def test_to_number_accepts_only_decimal_strings(spark):
    expected = {
        "12": 12.0,
        "-0.5": -0.5,
        "1e-3": 0.001,
        "2.5E+2": 250.0,
        "7.": 7.0,
        " 3 ": 3.0,
    }
    expected |= dict.fromkeys(
        ["", " ", None, "n/a", "NaN", "-Infinity", "inf ", "1d", "2f", "1,5"]
    )
    expected |= dict.fromkeys(["NaN\t", "Infinity\n", "0x1p3", "1d\t", ".", "1e"])
    assert evaluate_expression(spark, numbers.to_number("text"), expected) == expected


def test_to_number_matches_python_float_on_short_strings(spark):
    def parse_float(text: str) -> float | None:
        with suppress(ValueError):
            return float(text)

    texts = [
        "".join(chars)
        for size in range(4)
        for chars in product("09.e-dF é", repeat=size)
    ]
    expected = {
        text: parse_float(text)
        for text in [*texts, "0X1P3", "0x.8p1", "1x1p3", "1e5f", "1e1e1"]
    }
    assert evaluate_expression(spark, numbers.to_number("text"), expected) == expected


def test_to_integer_accepts_only_integer_strings(spark):
    expected = {"1741651200": 1741651200, "-3": -3}
    expected |= dict.fromkeys(["", None, "1.5", "1e3", "soon", str(2**63)])
    assert evaluate_expression(spark, numbers.to_integer("text"), expected) == expected


def test_round_to_integer_rounds_half_to_even(spark):
    expected = {0.5: 0, 1.5: 2, 2.5: 2, 2.51: 3, 1e30: None}
    assert (
        evaluate_expression(
            spark, numbers.round_to_integer(F.col("text")), expected, "double"
        )
        == expected
    )


def test_utc_day_and_week_start_ignore_session_time_zone(large_spark):
    day = buckets.utc_day(F.col("text"))
    days = {
        MIDNIGHT - 1: date(2025, 3, 10),
        MIDNIGHT: date(2025, 3, 11),
        -1: date(1969, 12, 31),
    }
    weeks = {MIDNIGHT - 86401: date(2025, 3, 3), MIDNIGHT - 86400: date(2025, 3, 10)}
    assert evaluate_expression(large_spark, day, days, "bigint") == days
    assert (
        evaluate_expression(large_spark, buckets.week_start(day), weeks, "bigint")
        == weeks
    )


def test_decode_calls_follows_abi_offset_and_checks_bounds(spark):
    expected = {
        abi_word(32) + abi_word(2) + "abcd" + "00" * 30: "abcd",
        abi_word(32) + abi_word(2) + "abcd": "abcd",
        abi_word(33) + "ff" + abi_word(1) + "ab": "ab",
        abi_word(32) + abi_word(0): "",
        abi_word(0): "",
        abi_word(32) + abi_word(3) + "abcd": None,
        abi_word(32) + abi_word(0)[:-2]: None,
        abi_word(32) + abi_word(1) + "abc": None,
        abi_word(32) + abi_word(1) + "abzz": None,
        abi_word(2**256 - 1) + abi_word(0): None,
        abi_word(2**32 - 1) + abi_word(0): None,
        abi_word(32) + abi_word(2**32 - 1): None,
        abi_word(32) + abi_word(2**64 + 1) + "ab": None,
        "": None,
    }
    cases_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("case"))
    selector = F.lit(calldata.POSTING_SELECTOR)
    calls_df = cases_df.withColumns(
        {"selector": selector, "input": F.concat(selector, "case")}
    )
    expected_payloads = {
        case: f"0x{digits}" for case, digits in expected.items() if digits is not None
    }
    assert dict(decode_calls(calls_df).collect()) == expected_payloads


def test_parse_array_requires_entire_input_to_be_a_json_array(spark):
    expected = {"[]": 0, ' [1,\n {"a": [2]}, null]\n': 3}
    expected |= dict.fromkeys(
        [
            "",
            "{}",
            "null",
            '"[]"',
            "[1,]",
            "['a']",
            "[NaN]",
            "[] x",
            "[][]",
            "[],[]",
            "[]]",
            "[]}",
        ]
        + ['[],"value":[1]', "[1", "﻿[]"]
    )
    length = F.array_size(strict_json.parse_array(F.col("text"), "string"))
    assert evaluate_expression(spark, length, expected) == expected


def test_parse_objects_validates_entire_input_for_flat_and_nested_json(spark):
    valid_inputs = ['{"a":"x"}', ' {"a":"x"}\n', '{"b":{},"a":"x"}', '[{"a":"x"},1]']
    expected = dict.fromkeys(valid_inputs, "x")
    expected |= {'{"a":"}{\\""}': '}{"', '{"a":"w","a":"x","fault":1}': "x"}
    expected |= dict.fromkeys(
        [
            '{"a":"x"}{}',
            '{"a":"x"}}',
            '{"a":"x"} y',
            '{"a":"x",}',
            '{"a":"x","b":NaN}',
            "{'a':'x'}",
        ]
        + [
            '{"a":"x","b":[}',
            '{"a":"x" "b":1}',
            '{"a":"x","b":"\n"}',
            '{"a":"x"',
            "",
            None,
        ],
        "",
    )
    parsed_values = F.concat_ws(
        ",", strict_json.parse_objects(F.col("text"), "a string")["a"]
    )
    assert evaluate_expression(spark, parsed_values, expected) == expected
