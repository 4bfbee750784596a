"""Tests for column functions, using explicit examples and Python reference implementations."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dialtally.functions import campaigns, dates, numbers, text
from dialtally.settings import DEFAULT_SETTINGS
from dialtally.small_tables import create_literal_table

few_examples = settings(max_examples=10, deadline=None, database=None)


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_literal_table(
        spark, [{"value": value} for value in values], f"value {data_type}"
    )
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, expected, data_type="string"):
    results = evaluate(spark, column_fn, expected, data_type)
    assert dict(zip(expected, results, strict=True)) == expected


def normalize_campaign(label):
    return campaigns.normalize_campaign(label, DEFAULT_SETTINGS)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_number_accepts_only_decimal_literals(either_mode):
    valid = {"3.7": 3.7, "-.5": -0.5, "+5.": 5.0, "2E+3": 2000.0, "\xa012\n": 12.0}
    # Synthetic malformed values, most of which a plain cast would accept.
    invalid = ["7d", "1f", "NaN", "Infinity", "0x1p3", "1e15", "-1e999", "\x011"]
    invalid += ["12,5", "", None]
    assert_maps(either_mode, numbers.parse_number, valid | dict.fromkeys(invalid))


def test_parse_integer_truncates_toward_zero(spark):
    assert_maps(spark, numbers.parse_integer, {"3.7": 3, "-3.7": -3, "n/a": 0, None: 0})


def test_parse_local_number_prefers_decimal_point_over_thousands_separator(spark):
    expected = {
        "40763.26": 40763.26,
        "40.844,79": 40844.79,
        "40.844": 40.844,
        "NaN": None,
    }
    assert_maps(spark, numbers.parse_local_number, expected)


def test_parse_score_returns_decimal_rounded_half_away_from_zero(either_mode):
    expected = {
        "87.125": Decimal("87.13"),
        "1.005": Decimal("1.01"),
        "-0.005": Decimal("-0.01"),
        "1e2": Decimal(100),
        "1e-999999999": Decimal(0),
        "1e8": None,
        "87,5": None,
    }
    assert_maps(either_mode, numbers.parse_score, expected)


def test_null_and_non_finite_doubles_become_zero(spark):
    values = [-1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numbers.finite_or_zero, values, "double") == [
        -1.5,
        0,
        0,
        0,
        0,
    ]


def test_percent_rounds_half_to_even_and_is_zero_without_positive_denominator(
    either_mode,
):
    expected = {16: 6.2, 0: 0.0, -4: 0.0, None: 0.0}
    assert_maps(
        either_mode, lambda total: numbers.percent(F.lit(1), total), expected, "int"
    )


def test_parse_day_requires_valid_iso_date_prefix(either_mode):
    valid = ["2024-02-29", "\xa02024-02-29", "2024-02-29T23:59:59.000Z", "2024-02-2999"]
    invalid = ["2025-02-29", "2024-2-29", "0000-01-01", "17/06/2025", "45812", "", None]
    expected = dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys(invalid)
    assert_maps(either_mode, dates.parse_day, expected)


def test_parse_day_tries_fallback_formats_after_iso(either_mode):
    expected = dict.fromkeys(
        ["2025-06-17", " 17/06/2025", "17/06/2025 10:30"], date(2025, 6, 17)
    )
    expected |= dict.fromkeys(["31/06/2025", "7/6/25", "17/06/2025x", "soon"])
    assert_maps(
        either_mode, lambda value: dates.parse_day(value, ["dd/MM/yyyy"]), expected
    )


def test_service_period_parses_month_from_all_leading_digits(either_mode):
    expected = {"3. Marzo": 202603, " 03-Mar": 202603, "012": 202612, "1": 202601}
    expected |= dict.fromkeys(["Marzo", "13", "120", "0", "9" * 30, None])
    assert_maps(
        either_mode, lambda month: dates.service_period(F.lit(2026), month), expected
    )


def test_add_periods_crosses_year_boundary(spark):
    assert_maps(
        spark, lambda period: dates.add_periods(period, -1), {202601: 202512}, "int"
    )
    assert_maps(
        spark, lambda period: dates.add_periods(period, 13), {202512: 202701}, "int"
    )


def test_period_formatting(spark):
    assert_maps(
        spark, dates.format_period_label, {202601: "ENE-26", 200512: "DIC-05"}, "int"
    )
    assert_maps(
        spark, dates.format_period, {202601: "2026-01", 2025: "", 202513: ""}, "int"
    )


@pytest.mark.parametrize("start", [date(1969, 12, 15), date(2026, 2, 20)])
def test_weekday_indices_are_consecutive_and_round_trip(spark, start):
    days = [start + timedelta(offset) for offset in range(30)]
    weekdays = [day for day in days if day.weekday() < 5]
    indices = evaluate(spark, dates.weekdays_before, map(str, weekdays), "date")
    assert indices == list(range(indices[0], indices[0] + len(weekdays)))
    assert evaluate(spark, dates.weekday_at, indices, "bigint") == weekdays


def test_agent_key_normalization(spark):
    expected = {
        "\tíñigo\xa0": "ÍÑIGO",
        "a  b": "A  B",
        "　": "UNKNOWN",
        None: "UNKNOWN",
    }
    assert_maps(spark, text.agent_key, expected)


def test_campaign_aliases_require_full_label_match(spark):
    expected = {
        " pago\xa0 flexible ": "REFINANCIAMIENTO",
        "tc titular": "TDC TITULAR",
        "plan zero per": "PLAN ZERO PER",
        "": "",
    }
    assert_maps(spark, normalize_campaign, expected)


@few_examples
@given(st.lists(st.text(text.WHITE_SPACE + "a~!é\x00\x1f", max_size=6), min_size=30))
def test_trim_matches_python_strip(spark, values):
    assert evaluate(spark, text.trim, values) == [
        value.strip(text.WHITE_SPACE) for value in values
    ]


@few_examples
@given(
    st.lists(
        st.lists(
            st.sampled_from(["tc", "Titular", "plan", "ZERO", "ñ", " ", "\xa0"])
        ).map("".join),
        min_size=30,
    )
)
def test_normalize_campaign_is_idempotent(spark, labels):
    normalized = evaluate(spark, normalize_campaign, labels)
    assert evaluate(spark, normalize_campaign, normalized) == normalized
