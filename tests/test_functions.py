import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kickstand.functions import clock, money, numbers, text, urls
from kickstand.functions.clock import DayRange
from kickstand.operators.frames import create_small_df

NBSP = "\N{NO-BREAK SPACE}"


def evaluate(spark, expression, values, data_type="string"):
    """Load the values into column `x` and return the expression's result for each one."""
    df = create_small_df(spark, [[value] for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, data_type), strict=True))
        == cases
    )


def test_local_day_boundary_is_21_utc(spark):
    cases = {
        datetime(2024, 1, 1, 20, 59, 59, 999999): False,
        datetime(2024, 1, 1, 21): True,
        datetime(2024, 1, 2, 20, 59, 59, 999999): True,
        datetime(2024, 1, 2, 21): False,
    }
    day = date(2024, 1, 2)
    assert_expression_results(
        spark, DayRange.single(day).holds_instant("x"), cases, "timestamp_ntz"
    )
    assert_expression_results(
        spark, clock.local_day("x") == F.lit(day), cases, "timestamp_ntz"
    )


def test_day_ranges():
    assert DayRange.month_of(date(2024, 1, 31), -1) == DayRange(
        date(2023, 12, 1), date(2024, 1, 1)
    )
    assert len(DayRange.month_of(date(2024, 2, 10)).days()) == 29
    assert DayRange(date(2024, 1, 2)).among(
        ["2024-01-02", "2024-01-01", "30.01.2024", ""]
    ) == ["2024-01-02"]
    with pytest.raises(ValueError, match="before it starts"):
        DayRange(date(2024, 1, 2), date(2024, 1, 1))
    with pytest.raises(ValueError, match="open range"):
        DayRange().days()


@pytest.mark.parametrize(
    ("name", "anchor", "first", "last"),
    [
        ("this_month", "2024-03-10", "2024-03-01", "2024-03-10"),
        ("last_month", "2024-03-10", "2024-02-01", "2024-02-29"),
        ("last_month", "2024-01-31", "2023-12-01", "2023-12-31"),
        ("half_month", "2024-03-10", "2024-03-01", "2024-03-15"),
        ("half_month", "2024-03-25", "2024-03-01", "2024-03-15"),
    ],
)
def test_month_periods(spark, name, anchor, first, last):
    period = clock.MONTH_PERIODS[name](F.col("x").cast("date"))
    assert evaluate(spark, F.array(*period).cast("array<string>"), [anchor]) == [
        [first, last]
    ]


def test_durations_ignore_dst_gap_in_session_time_zone(spark):
    start_time = F.lit("2024-10-06 01:30").cast("timestamp_ntz")
    assert evaluate(
        spark,
        clock.microseconds_between(start_time, "x"),
        [datetime(2024, 10, 6, 3, 30, 0, 1)],
        "timestamp_ntz",
    ) == [timedelta(hours=2) // clock.ONE_MICROSECOND + 1]


def test_parses_numbers_of_any_length_and_returns_null_on_overflow(spark):
    amounts = ["0" * 50 + "7,005", "9" * 26 + ",994", "9" * 26 + ",995", "9" * 500]
    assert evaluate(spark, numbers.parse_amount("x", None), amounts) == [
        Decimal("7.01"),
        Decimal("9" * 26 + ".99"),
        None,
        None,
    ]
    counts = [f"{-(2**63)},0", str(2**63), "0" * 50 + "7"]
    assert evaluate(spark, numbers.parse_count("x", None), counts) == [
        -(2**63),
        None,
        7,
    ]


def test_bonus_coverage_is_capped_at_debit_and_preserves_negative_debit(spark):
    cases = [
        (-5, 100, None),
        (None, 100, None),
        (30, 60, 40),
        (150, None, 100),
        (10, -5, None),
        (0, -5, 0),
    ]
    df = create_small_df(
        spark, cases, "bonus_before int, debit_bonus int, debit_fiat int"
    )
    assert [row[0] for row in df.select(money.covered_by_bonus()).collect()] == [
        0,
        0,
        30,
        100,
        -5,
        0,
    ]


def test_parse_amount_handles_valid_and_invalid_values(spark):
    valid_cases = {
        f"1{NBSP}234,5": Decimal("1234.5"),
        "7": 7,
        "2.675": Decimal("2.68"),
        "-0,005": Decimal("-0.01"),
    }
    invalid_cases = dict.fromkeys(
        ["", " 7", "7\n", "1 500", "1.200,50", "+7", "7,", "1e3", "1" * 16, None]
    )
    assert_expression_results(
        spark, numbers.parse_amount("x"), valid_cases | invalid_cases
    )


def test_parse_count_accepts_only_integer_values(spark):
    assert_expression_results(
        spark,
        numbers.parse_count("x"),
        {"7,0": 7, f"-1{NBSP}000": -1000, "7,5": None, "7,001": None},
    )


def test_format_thousands_rounds_half_to_even_and_preserves_sign(spark):
    cases = {
        "2.5": "2",
        "3.5": "4",
        "1234567.4": "1 234 567",
        "-0.4": "-0",
        "-1500": "-1 500",
        None: "0",
    }
    assert_expression_results(
        spark, numbers.format_thousands(F.col("x").cast(money.MONEY_TYPE)), cases
    )


def test_ratio_formatting_matches_python(spark):
    rng = random.Random(1)
    ties = [count / 1000 for count in range(-2005, 2005, 10)]
    values = [
        *ties,
        -0.001,
        *(rng.randint(-(10**9), 10**9) / rng.randint(1, 400) for _ in range(2000)),
    ]
    expected = [f"{value:,.2f}".replace(",", " ") for value in values]
    assert (
        evaluate(spark, numbers.format_thousands("x", 2), values, "double") == expected
    )


def test_ascii_case_folding_does_not_match_uppercase_cyrillic(spark):
    comments = ["штраф", "Повторный штраф", "Штраф", None]
    assert evaluate(spark, text.contains_keyword("x", "штраф"), comments) == [
        True,
        True,
        False,
        None,
    ]
    assert evaluate(
        spark, text.contains_keyword("x", "штраф", "unicode"), comments
    ) == [True, True, True, None]
    assert evaluate(spark, text.contains_keyword("x", "Fine"), ["a FINE", "fin"]) == [
        True,
        False,
    ]


def test_normalize_comment_lowercases_removes_digits_and_collapses_whitespace(spark):
    assert evaluate(
        spark, text.normalize_comment("x"), [f" Штраф{NBSP}12 \t за 3D\r\n"]
    ) == ["штраф за d"]


def test_fill_template_substitutes_values_and_rejects_unknown_placeholders(spark):
    rendered = text.fill_template("{{{name}}}!", {"name": text.escape_html("x")})
    assert evaluate(spark, rendered, ["<&>"]) == ["{&lt;&amp;&gt;}!"]
    with pytest.raises(ValueError, match="nmae"):
        text.fill_template("{nmae}", {"name": F.col("x")})


def test_parses_base_url_and_query_parameters(spark):
    url = "h?a=1&b=x=y&aa=&a=2#f"
    assert evaluate(spark, urls.url_params("x"), [url]) == [
        [("a", "1"), ("b", "x=y"), ("aa", ""), ("a", "2#f")]
    ]
    invalid_cases = dict.fromkeys(["h", "h?", "h?a", "h?a=1&", "h?a=1?b=2", None])
    assert_expression_results(
        spark, urls.base_url("x"), {url: "h", "?=": ""} | invalid_cases
    )
    assert_expression_results(
        spark,
        urls.url_param("x", "a"),
        {url: "2#f", "h?a=": "", "h?A=1": None} | invalid_cases,
    )


def test_parses_url_with_many_query_parameters(spark):
    url = "h?" + "&".join(f"p={number}" for number in range(50_000))
    assert evaluate(spark, urls.url_param("x", "p"), [url]) == ["49999"]
