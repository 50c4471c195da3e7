"""Tests for label, name, date and measure functions against pure Python references."""

import itertools
import sys
import unicodedata
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from finmart.functions import dates, measures, text
from finmart.model import FRACTION, INTEGER, MONEY, TEXT, build_schema
from finmart.operators.frames import create_literal_df
from finmart.runtime import session_settings
from tests.plain_files import parse_date, normalize_name

WHITESPACE_CHARS = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]


def apply(spark, column_fn, values):
    df = create_literal_df(spark, build_schema({"value": TEXT}), zip(values))
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


@pytest.mark.parametrize("icu", ["true", "false"])
def test_clean_label_only_trims_and_lowercases(spark, icu):
    values = [f"{space}A{space}Ç{space}{space}" for space in WHITESPACE_CHARS]
    values += [f"a{space}" for space in WHITESPACE_CHARS]
    values += [
        "",
        "  ",
        "a  b",
        "\u200bA\u200b",
        "C\u0327",
        "İ",
        "ΟΔΟΣ",
        "~X",
        "😀 ",
        "\0A\0",
    ]
    with session_settings(spark, {"spark.sql.icu.caseMappings.enabled": icu}):
        cleaned = apply(spark, text.clean_label, [*values, None])
    assert cleaned == [*(value.strip().lower() for value in values), None]


def test_clean_label_handles_long_strings(spark):
    value = " É" + " " * 300_000 + "x\n" * 100_000
    assert apply(spark, text.clean_label, [value]) == [value.strip().lower()]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(st.characters(max_codepoint=0x24F)), max_size=50))
def test_cleaning_and_standardizing_are_idempotent(spark, values):
    for column_fn in (text.clean_label, text.standard_name):
        first_pass = apply(spark, column_fn, values)
        assert apply(spark, column_fn, first_pass) == first_pass


def test_standard_names_follow_unicode_decomposition(spark):
    characters = [chr(code) for code in range(sys.maxunicode)]
    decomposable = [c for c in characters if unicodedata.decomposition(c)[:1].isalnum()]
    values = [f"-A{c}b " for c in (*decomposable, *characters[:0x370])]
    values += ["Data Competência", "??", "", "Nº_1"]
    expected = [normalize_name(value) for value in values]
    assert apply(spark, text.standard_name, values) == expected
    assert [text.standardize_field_name(value) for value in values] == expected


@pytest.mark.parametrize("day_first", [False, True])
def test_parse_timestamp_detects_format_per_value(spark, day_first):
    parts = ["0", "00", "1", "02", "4", "12", "13", "29", "30", "31", "32", "001"]
    values = [
        template.format(*numbers)
        for numbers in itertools.product(parts, parts, ["2023", "2024", "24"])
        for template in ("{0}/{1}/{2}", "{2}-{0}-{1}")
    ]
    values += [
        template.format(year)
        for year in range(1600, 2300)
        for template in ("{}-06-01", "1/6/{}")
    ]
    times = [
        "T02:30:00",
        " 23:59:59",
        " 24:00:00",
        " 10:00:60",
        " 10:00",
        " 10:00:00.5",
        "Z",
        "\n",
    ]
    values += [f"2024-03-10{time}" for time in times]
    values += ["45292", "2024", "today", ""]
    values += ["\u30003/4/2024\u00a0", "3/4/2024 10:00:00", "٢٠٢٤-01-01"]
    parsed = apply(spark, lambda value: dates.parse_timestamp(value, day_first), values)
    assert parsed == [parse_date(value, day_first) for value in values]


@pytest.mark.parametrize(
    "serial, date1904, expected",
    [
        ("45292", False, datetime(2024, 1, 1)),
        ("43830", True, datetime(2024, 1, 1)),
        ("45292.99999999", False, datetime(2024, 1, 2)),
        ("45361.1041666667", False, datetime(2024, 3, 10, 2, 30)),
        ("1", False, datetime(1900, 1, 1)),
        ("61", False, datetime(1900, 3, 1)),
        ("1e300", False, None),
        ("NaN", False, None),
    ],
)
def test_converts_excel_serial_dates_to_timestamps(spark, serial, date1904, expected):
    def convert(value):
        return dates.serial_to_timestamp(value.cast("double"), lit(date1904))

    assert apply(spark, convert, [serial]) == [expected]


def test_date_keys_and_month_indexes_round_trip(spark):
    def round_trip(value):
        day = value.cast("date")
        key = dates.date_key(day)
        index = dates.month_index(day)
        return struct(key, dates.date_from_key(key), dates.month_from_index(index))

    assert apply(spark, round_trip, ["1678-01-01", "2024-12-31"]) == [
        (16780101, date(1678, 1, 1), date(1678, 1, 1)),
        (20241231, date(2024, 12, 31), date(2024, 12, 1)),
    ]


@pytest.mark.parametrize(
    "target, cases",
    [
        (
            MONEY,
            {"1.234,50": "1234.50", " -0,005\u00a0": "-0.01", "0," + "4" * 60: "0.44"},
        ),
        (MONEY, dict.fromkeys(["", "-", "1,", ",5", "+1", "1e3", "1,2,3", "R$ 1"])),
        (MONEY, {"9" * 16: "9" * 16, "9" * 17: None, "9" * 60: None}),
        (FRACTION, {"0,12345": "0.1235", "100000": None}),
        (INTEGER, {"2,5": "3", "-2,5": "-3", "2147483647,5": None}),
    ],
)
def test_measures_round_half_away_from_zero_or_return_null(spark, target, cases):
    def parse_measure(value):
        return measures.round_to_decimal(
            measures.normalize_number(value, lit(","), lit(".")), target
        )

    assert apply(spark, parse_measure, cases) == [
        value and Decimal(value) for value in cases.values()
    ]
