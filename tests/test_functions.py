"""Edge-case tests for column functions. Malformed input strings are synthetic."""

import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from fundloom.conventions import TRANSACTION_TYPES
from fundloom.functions import dates, numeric, parsing, statistics, text
from tests.helpers import day, evaluate_column_function


def assert_maps_texts(spark, function, expected: dict):
    assert (
        evaluate_column_function(spark, function, "text string", expected) == expected
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    full_width = "\N{IDEOGRAPHIC SPACE}"
    no_break = "\xa0"
    zero_width = "\N{ZERO WIDTH SPACE}"
    assert_maps_texts(
        spark,
        text.strip,
        {
            "plain": "plain",
            "\t a b\r\n": "a b",
            f"{full_width}é{no_break}": "é",
            f"a{no_break}b": f"a{no_break}b",
            f"a{zero_width}": f"a{zero_width}",
            f" {full_width}": None,
            "": None,
            None: None,
        }
        | {f"x{space}": "x" for space in text.WHITE_SPACE}
        | {f"{space}x": "x" for space in text.WHITE_SPACE},
    )


def test_capitalise_uppercases_only_first_letter(spark):
    expected = {
        "not VERIFIED": "Not verified",
        "é": "É",
        "Pending": "Pending",
        None: None,
    }
    assert_maps_texts(spark, text.capitalise, expected)


def test_standardise_enum_keeps_unknown_values(spark):
    expected = {
        "sip": "SIP",
        "lUMPSUM": "Lumpsum",
        "SIP": "SIP",
        "sWitch": "sWitch",
        None: None,
    }
    assert_maps_texts(
        spark, lambda column: text.standardise_enum(column, TRANSACTION_TYPES), expected
    )


def test_parse_decimal_rounds_half_away_from_zero_and_rejects_invalid_input(spark):
    valid = {
        "+500": "500",
        "5.000E+03": "5000",
        "12.345": "12.35",
        "-12.345": "-12.35",
        "1.005": "1.01",
        "0.004": "0",
        ".5": "0.5",
        "5.": "5",
        "0e99": "0",
        "1e-999999999": "0",
        "9999999999999.994": "9999999999999.99",
    }
    invalid = [
        "9999999999999.995",
        "1e2147483647",
        "NaN",
        "Infinity",
        "1,25,000",
        "5d",
        "0x10",
    ]
    invalid += ["५", "5\n", " 5", "e5", ".", "-", "", None]
    expected = {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_maps_texts(
        spark, lambda column: parsing.parse_decimal(column, "decimal(15,2)"), expected
    )


def test_parse_whole_number_accepts_integers_in_decimal_and_scientific_notation(spark):
    assert_maps_texts(
        spark,
        parsing.parse_whole_number,
        {
            "7": 7,
            "007": 7,
            "7.0": 7,
            "-7": -7,
            "70e-1": 7,
            "1.25e2": 125,
            "0.00": 0,
            "0e-5": 0,
        }
        | {"9223372036854775807": 2**63 - 1, "9223372036854775807.0": 2**63 - 1}
        | dict.fromkeys(
            ["7.5", "75e-1", "7." + "0" * 40 + "1", "1e-400", "9223372036854775808"]
        )
        | dict.fromkeys(["F-7", "7.0.5", "unknown", "e", "", None]),
    )


def test_parse_moment_requires_valid_iso_date_or_full_timestamp(spark):
    assert_maps_texts(
        spark,
        parsing.parse_moment,
        {
            "2024-02-29": datetime(2024, 2, 29),
            "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
            "2024-02-29T01:02:03": datetime(2024, 2, 29, 1, 2, 3),
        }
        | dict.fromkeys(
            ["2023-02-29", "2024-2-9", "2024-02", "29/02/2024", "0000-01-01"]
        )
        | dict.fromkeys(
            ["2024-02-29 24:00:00", "2024-02-29 23:59:60", "2024-02-29 10:00"]
        ),
    )


def test_parse_day_first_date(spark):
    invalid = dict.fromkeys(
        ["31-02-2024", "1-2-2024", "2024-02-01", "01-02-2024 ", None]
    )
    assert_maps_texts(
        spark, parsing.parse_day_first_date, {"01-02-2024": day(32)} | invalid
    )


def test_percent_of_avoids_double_rounding(spark):
    expected = {
        (Decimal("1234499999.99"), Decimal(10**10)): Decimal("12.34"),
        (Decimal(1), Decimal(800)): Decimal("0.13"),
        (Decimal(-1), Decimal(800)): Decimal("-0.13"),
        (Decimal(10**22), Decimal(3 * 10**22)): Decimal("33.33"),
        (Decimal(1), Decimal(0)): None,
        (None, Decimal(1)): None,
    }
    schema = "part decimal(25,2), whole decimal(35,2)"
    assert (
        evaluate_column_function(spark, numeric.percent_of, schema, expected)
        == expected
    )


def test_magnitude_bands_are_monotonic_and_nested(spark):
    rng = random.Random(1)
    values = [rng.choice([-1, 1]) * 10 ** rng.uniform(-15, 308) for _ in range(500)]
    values = sorted([*values, 0.0, 1.0, math.nextafter(1.0, 2), math.inf, -math.inf])
    coarse = evaluate_column_function(
        spark, numeric.magnitude_band, "value double", values
    )
    fine = evaluate_column_function(
        spark, lambda v: numeric.magnitude_band(v, 2**30), "value double", values
    )
    assert list(coarse.values()) == sorted(coarse.values())
    assert len(set(zip(coarse.values(), fine.values()))) == len(set(fine.values()))


def test_weekdays_between_matches_brute_force(spark):
    spans = [
        (start, start + length)
        for start in range(-9000, -8993)
        for length in range(1, 17)
    ]
    spans += [(start + 9000, end + 9000) for start, end in spans]
    expected = {
        (day(start), day(end)): sum(day(n).weekday() < 5 for n in range(start + 1, end))
        for start, end in spans
    }
    assert (
        evaluate_column_function(
            spark, dates.weekdays_between, "a date, b date", expected
        )
        == expected
    )


def test_subtract_years_clamps_leap_day_to_february_28(spark):
    expected = {date(2024, 2, 29): date(2023, 2, 28)}
    assert {
        input_date: dates.subtract_years(input_date, 1) for input_date in expected
    } == expected


def test_slope_p_value_matches_tabulated_critical_values(spark):
    two_sided_five_percent = {
        1: 12.706205,
        2: 4.302653,
        3: 3.182446,
        10: 2.228139,
        1001: 1.962337,
    }
    fits = [(t**2 / (t**2 + dof), dof + 2) for dof, t in two_sided_five_percent.items()]
    p_values = evaluate_column_function(
        spark, statistics.slope_p_value, "r2 double, n bigint", fits
    )
    assert list(p_values.values()) == pytest.approx([0.05] * len(fits), abs=1e-6)


def test_slope_p_value_edge_cases(spark):
    undefined = dict.fromkeys([(0.5, 2), (0.5, 0), (None, 9)])
    expected = {(0.0, 50): 1.0, (1 + 1e-15, 51): 0.0} | undefined
    assert (
        evaluate_column_function(
            spark, statistics.slope_p_value, "r2 double, n bigint", expected
        )
        == expected
    )
