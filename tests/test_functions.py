from datetime import date, datetime
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from tallybeam.functions import codes, dates, money, text
from tests.frames import evaluate


def assert_expression_results(spark, expression, schema, cases):
    assert dict(zip(cases, evaluate(spark, expression, schema, cases))) == cases


def test_title_case_capitalizes_after_punctuation_except_apostrophes(spark):
    cases = {
        "o'NEIL-smith l.l.c.": "O'neil-Smith L.L.C.",
        "émile\tøst (a)/b": "Émile\tØst (A)/B",
        "a=b`c_d 2nd": "A=b`c_D 2nd",
        "  x  ": "  X  ",
        "": "",
        None: None,
    }
    assert_expression_results(spark, text.title_case("v"), "v string", cases)


def test_concat_ws_strict_returns_null_if_any_input_is_null(spark):
    cases = {("a", "b"): "a, b", ("", "b"): ", b", ("a", None): None}
    assert_expression_results(
        spark, text.concat_ws_strict(", ", "x", "y"), "x string, y string", cases
    )


def test_is_number_accepts_only_plain_numbers(spark):
    cases = {
        "24020": True,
        " 1.5 ": True,
        "1e3": True,
        "12D": False,
        "NaN": False,
        "1 2": False,
        "": False,
    }
    assert_expression_results(spark, text.is_number("v"), "v string", cases)


def test_short_codes_return_partial_segments(spark):
    assert_expression_results(
        spark,
        codes.base_account("v"),
        "v string",
        {"99-10-4100.00": "4100.00", "41": "41", "": "", None: None},
    )
    assert_expression_results(
        spark,
        codes.job_type_number("v"),
        "v string",
        {"24-02-12345": "02", "24-0": "-0", "7": "7"},
    )
    assert_expression_results(
        spark,
        codes.job_division("v"),
        "v string",
        {"24-02-12345": "99-12", "7": "99-7", None: None},
    )


def test_composite_key_ignores_case_and_nulls(spark):
    cases = {("bölt", "i-1"): "BÖLTI-1", (None, " a"): " A", (None, None): ""}
    assert_expression_results(
        spark, codes.build_composite_key("x", "y"), "x string, y string", cases
    )


@pytest.mark.parametrize(("day", "sunday"), [(15, 12), (13, 12), (12, 5), (18, 12)])
def test_previous_sunday_is_strictly_earlier(day, sunday):
    assert dates.previous_sunday(date(2025, 10, day)) == date(2025, 10, sunday)


def test_parse_time_to_seconds_accepts_only_valid_times(spark):
    invalid_cases = dict.fromkeys(
        ["24:00:00", "12:60:00", "8:00:00", "08:00:00\n", "n/a", "", None]
    )
    assert_expression_results(
        spark,
        dates.parse_time_to_seconds("v"),
        "v string",
        {"00:00:00": 0, "23:59:59": 86_399, **invalid_cases},
    )


def test_parse_date_prefix_ignores_time_and_timezone(spark):
    invalid_cases = dict.fromkeys(
        ["2025-02-30", "2025-1-5", "2025", "Copy of 2025-01-01", None]
    )
    assert_expression_results(
        spark,
        dates.parse_date_prefix("v"),
        "v string",
        {"2025-01-15T23:30:00-08:00": date(2025, 1, 15), **invalid_cases},
    )


def test_combine_date_time_preserves_time_in_dst_gap(spark):
    cases = {
        (date(2025, 3, 9), "02:30:00"): datetime(2025, 3, 9, 2, 30),
        (date(2025, 3, 9), "x"): None,
    }
    assert_expression_results(
        spark, dates.combine_date_time("d", "t"), "d date, t string", cases
    )


def test_share_is_exact_at_thresholds_and_zero_for_zero_denominator(spark):
    cases = {
        (Decimal("0.17"), Decimal("0.2")): 0.85,
        (Decimal("2.86"), Decimal("4.4")): 0.65,
        (Decimal(5), Decimal(0)): 0.0,
        (None, Decimal(0)): None,
        (Decimal(5), None): None,
    }
    assert_expression_results(
        spark,
        money.share("part", "whole"),
        "part decimal(18,2), whole decimal(20,4)",
        cases,
    )


def test_divide_to_cents_rounds_exactly(spark):
    cases = {
        (Decimal("0.01"), Decimal("0.4")): Decimal("0.03"),
        (Decimal("-0.01"), Decimal("0.4")): Decimal("-0.03"),
        (Decimal("0.01"), Decimal("-0.4")): Decimal("-0.03"),
        (Decimal("100"), Decimal("20000.0001")): Decimal("0.00"),
        (Decimal("99999999999999999999999.99"), Decimal("0.3333")): Decimal(
            "300030003000300030003000.27"
        ),
        (None, Decimal(1)): None,
    }
    assert_expression_results(
        spark,
        money.divide_to_cents(F.col("v"), F.col("rate")),
        "v decimal(28,2), rate decimal(9,4)",
        cases,
    )


def test_size_group_upper_bounds_are_inclusive(spark):
    cases = {
        Decimal(-1): "0-10K",
        Decimal(10000): "0-10K",
        Decimal("10000.01"): "10-25K",
        None: "100K+",
    }
    assert_expression_results(spark, money.size_group("v"), "v decimal(18,2)", cases)
