import datetime as dt
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from candlewick.functions import display, numeric, times
from tests.brute_force import round_half_away
from tests.support import evaluate_expression, to_price, settings, parse_utc

NAN, INF = math.nan, math.inf


def assert_function_results(spark, function, input_type, cases):
    actual = evaluate_expression(
        spark, function(col("x")), f"x {input_type}", [value for value, _ in cases]
    )
    assert actual == [expected for _, expected in cases]


def make_division_cases():
    rng = random.Random(1)
    small_cases = [
        (dividend, divisor)
        for dividend in range(-13, 14)
        for divisor in (-4, -3, -2, 0, 1, 2, 3, 4)
    ]
    ties = [
        (rng.randrange(10**6) * 10**12 + 5 * 10**11 + offset, 10**12)
        for offset in (-1, 0, 1) * 9
    ]
    return small_cases + ties + [(-dividend, divisor) for dividend, divisor in ties]


def test_round_half_away(spark):
    cases = [
        (1.005, 1.01),
        (-1.005, -1.01),
        (0.125, 0.13),
        (1.00499999, 1.0),
        (None, None),
    ]
    large_cases = [
        (1e12, 1e12),
        (123456789012.125, 123456789012.13),
        (1e300, 1e300),
        (INF, INF),
    ]
    assert_function_results(
        spark, lambda x: numeric.round_half_away(x, 2), "DOUBLE", cases + large_cases
    )


def test_round_half_even(spark):
    cases = [
        (1.005, 1.0),
        (1.015, 1.02),
        (-0.125, -0.12),
        (0.135, 0.14),
        (1.00500001, 1.01),
    ]
    assert_function_results(
        spark, lambda x: numeric.round_half_even(x, 2), "DOUBLE", [*cases, (None, None)]
    )


@pytest.mark.parametrize("rounding", [numeric.round_half_away, numeric.round_half_even])
def test_rounding_does_not_return_negative_zero(spark, rounding):
    [zero] = evaluate_expression(spark, rounding(col("x"), 2), "x DOUBLE", [-0.001])
    assert math.copysign(1, zero) == 1


def test_divide_half_even_is_exact(spark):
    cases = make_division_cases()
    quotient = numeric.divide_half_even(col("a"), col("b"))
    actual = evaluate_expression(spark, quotient, "a LONG, b LONG", cases)
    assert actual == [round(Fraction(a, b)) if b else None for a, b in cases]


def test_divide_half_away_is_exact(spark):
    cases = make_division_cases()
    quotient = numeric.divide_half_away(col("a"), col("b"))
    actual = evaluate_expression(spark, quotient, "a LONG, b LONG", cases)
    assert actual == [
        round_half_away(Fraction(a, b), 0) if b else None for a, b in cases
    ]


def test_truncate_to_long(spark):
    valid_cases = [(1.9, 1), (-1.9, -1), (-(2.0**63), -(2**63))]
    invalid_cases = [(value, None) for value in (2.0**63, -1e19, NAN, INF, -INF, None)]
    assert_function_results(
        spark, numeric.truncate_to_long, "DOUBLE", valid_cases + invalid_cases
    )


def test_finite_or_null(spark):
    cases = [(1.5, 1.5), (NAN, None), (INF, None), (-INF, None), (None, None)]
    assert_function_results(spark, numeric.finite_or_null, "DOUBLE", cases)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_timestamp_parsing_and_formatting_ignore_session_time_zone(spark, zone):
    cases = [
        ("2024-03-10", "2024-03-10T00:00:00+00:00"),
        ("2024-03-10 02:30:00", "2024-03-10T02:30:00+00:00"),
        ("2024-11-03T01:30:00.000Z", "2024-11-03T01:30:00+00:00"),
        ("2024-01-01T00:00:00.5+05:30", "2023-12-31T18:30:00.500000+00:00"),
        ("1969-12-31 19:00:00.000001-04:00", "1969-12-31T23:00:00.000001+00:00"),
        ("0999-05-01", "0999-05-01T00:00:00+00:00"),
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_function_results(
            spark,
            lambda x: times.format_iso_timestamp(times.parse_instant(x)),
            "STRING",
            cases,
        )
        date_cases = [(text, dt.date.fromisoformat(iso[:10])) for text, iso in cases]
        assert_function_results(
            spark,
            lambda x: times.utc_date(times.parse_instant(x)),
            "STRING",
            date_cases,
        )


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        None,
        "",
        "NaT",
        "now",
        "31/10/2024",
        "2023-02-29",
        "2024-1-1",
        "0000-01-01",
    ]
    texts += [" 2024-01-01", "2024-01-01\n", "2024-01-01Z", "2024-01-01T24:00:00"]
    texts += [
        "2024-01-01T10:00:60",
        "2024-01-01T10:00:00+25:00",
        "2024-01-01T10:00:00 UTC",
    ]
    invalid_cases = [(text, None) for text in texts]
    assert_function_results(spark, times.parse_instant, "STRING", invalid_cases)
    assert_function_results(
        spark,
        lambda x: times.parse_instant(x, short_forms=True),
        "STRING",
        invalid_cases,
    )


def test_short_forms_are_parsed_only_when_enabled(spark):
    cases = [
        ("2024-01-01T10:30", parse_utc("2024-01-01T10:30")),
        ("2024-01-01 10:30-05", parse_utc("2024-01-01T15:30")),
        ("2024-01-01T10:30:00+0530", parse_utc("2024-01-01T05:00")),
        ("2024-01-01T10:30:00.123456789Z", parse_utc("2024-01-01T10:30:00.123456")),
    ]
    assert_function_results(
        spark, lambda x: times.parse_instant(x, short_forms=True), "STRING", cases
    )
    assert_function_results(
        spark, times.parse_instant, "STRING", [(text, None) for text, _ in cases]
    )


def test_lookback_excludes_end_date(spark):
    cases = [(dt.date(2024, 1, day), day in (7, 8, 9)) for day in range(6, 12)]
    assert_function_results(
        spark,
        lambda x: times.within_lookback(x, dt.date(2024, 1, 10), 3),
        "DATE",
        cases,
    )


def test_compact_number(spark):
    cases = [
        (999, "999"),
        (-999, "-999"),
        (1000, "1.0K"),
        (1250, "1.2K"),
        (1350, "1.4K"),
    ]
    cases += [(999_999, "1000.0K"), (-2_500_000, "-2.50M"), (1_005_000_000, "1.00B")]
    cases += [(1_005_000_001, "1.01B"), (-(2**63), "-9223372036.85B"), (None, "–")]
    assert_function_results(spark, display.compact_number, "LONG", cases)


def test_money_text(spark):
    cases = [
        ("1234.5", "$1234.50"),
        ("0.125", "$0.12"),
        ("0.135", "$0.14"),
        ("0", "$0.00"),
    ]
    decimal_cases = [(to_price(amount), text) for amount, text in cases]
    assert_function_results(
        spark, display.money_text, "DECIMAL(12,4)", [*decimal_cases, (None, "–")]
    )


def test_percent_text(spark):
    cases = [
        (0.0, "+0.00%"),
        (-0.00001, "-0.00%"),
        (0.01225, "+1.22%"),
        (0.01235, "+1.24%"),
    ]
    cases += [(999999999998.0, "+99999999999800.00%"), (NAN, "–"), (None, "–")]
    assert_function_results(spark, display.percent_text, "DOUBLE", cases)


def test_trend_badge(spark):
    cases = [
        ("UP", "🟢 UP"),
        ("DOWN", "🔴 DOWN"),
        ("NEUTRAL", "🟡 NEUTRAL"),
        ("up", "–"),
    ]
    assert_function_results(spark, display.trend_badge, "STRING", [*cases, (None, "–")])
