"""Tests for column expressions."""

import math
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from clickgrove.functions import names, numbers, times
from clickgrove.session import session_settings
from clickgrove.sources.small import from_rows
from tests.support import collect_tuples, utc


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate ``expression`` on a column ``x`` containing ``values`` and return the results."""
    df = from_rows(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in collect_tuples(df.select(expression))]


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_timestamp_parsing_is_independent_of_session_time_zone(spark, zone):
    valid = {
        "2025-03-09 02:30:00": "2025-03-09 02:30:00",
        "  2025-03-09T21:04:55Z ": "2025-03-09 21:04:55",
        "2025-03-09 21:04:55.1234569": "2025-03-09 21:04:55.123456",
        "2025-03-09T21:04:55.5-03:00": "2025-03-10 00:04:55.5",
        "2024-02-29 00:00:00+05:30": "2024-02-28 18:30:00",
    }
    # Synthetic malformed timestamps.
    invalid = [
        None,
        "",
        "2025-03-09",
        "2025-02-30 10:00:00",
        "2025-03-09 24:00:00",
        "2025-03-09 21:04:60",
    ]
    invalid += [
        "2025-03-09 21:04:55\n",
        "2025-03-09 21:04:55.",
        "2025-03-09 21:04:55ZZ",
        "2025-03-09 21:04:55 UTC",
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(spark, times.parse_timestamp("x"), valid) == [
            utc(text) for text in valid.values()
        ]
        assert evaluate(spark, times.parse_timestamp("x"), invalid) == [None] * len(
            invalid
        )


def test_calendar_fields_use_utc(spark):
    fields = struct(
        times.utc_date("x"),
        times.utc_week("x"),
        times.utc_month("x"),
        times.utc_hour("x"),
    )
    results = evaluate(
        spark,
        fields,
        [utc("2024-07-01 00:10:00"), utc("1969-12-31 23:59:59.5")],
        "timestamp",
    )
    assert [tuple(result.values()) for result in results] == [
        (date(2024, 7, 1), date(2024, 7, 1), date(2024, 7, 1), 0),
        (date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1), 23),
    ]


def test_iso_formatting_uses_utc(spark):
    formatted = evaluate(
        spark,
        times.iso_utc_text(col("x")),
        [utc("2025-01-01 00:00:01.25")],
        "timestamp",
    )
    assert formatted == ["2025-01-01T00:00:01.250000Z"]


def test_nan_is_neither_finite_nor_above_threshold(spark):
    values = [1.0, math.inf, math.nan, None]
    assert evaluate(spark, numbers.is_finite("x"), values, "double") == [
        True,
        False,
        False,
        None,
    ]
    assert evaluate(spark, numbers.is_above("x", 0), values, "double") == [
        True,
        True,
        False,
        None,
    ]


def test_digits_to_int_parses_only_digit_strings(spark):
    texts = [" 0100 ", "0", "+1", "1.0", "1\n", "", None, "9" * 30]
    assert evaluate(spark, numbers.digits_to_int("x"), texts) == [100, 0] + [None] * 6


def test_name_sanitization_matches_in_python_and_spark(spark):
    raw_names = ["Kiosk (v=2)", "a,b;{c}\n\td", "é.`"]
    expected = ["Kiosk_v2", "abcd", "é.`"]
    assert [names.sanitize_name(name) for name in raw_names] == expected
    assert evaluate(spark, names.sanitize_name_values(col("x")), raw_names) == expected


def test_duplicate_name_suffix_skips_existing_names():
    assert names.sanitize_unique_names(["a b", "A_B", "a_b_2"]) == [
        "a_b",
        "A_B_3",
        "a_b_2",
    ]


@given(st.lists(st.text("aA_ 2(", max_size=4), max_size=12))
def test_sanitized_names_are_unique_ignoring_case(raw_names):
    assert len(
        {name.lower() for name in names.sanitize_unique_names(raw_names)}
    ) == len(raw_names)
