"""Test date validation and normalization against explicit cases and Python's calendar module."""

import calendar
from datetime import date
from itertools import product

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings

from tests.small_tables import LOADED_AT, TODAY
from tests.support import create_input_df, settings
from tieout.plans.requests import normalize_periods, route_requests, validate_dates

EMPTY_DATE_ERROR = "Input date is NULL or empty"
DATE_FORMAT_ERROR = "Invalid date format, expected YYYY-MM-DD"
INVALID_DATE_ERROR = "Invalid date"

# (date text, expected normalization result, expected strict validation result)
CASES = [
    (None, EMPTY_DATE_ERROR, EMPTY_DATE_ERROR),
    ("", EMPTY_DATE_ERROR, EMPTY_DATE_ERROR),
    ("01-10-2023", DATE_FORMAT_ERROR, DATE_FORMAT_ERROR),
    ("2023-1-5", DATE_FORMAT_ERROR, DATE_FORMAT_ERROR),
    (" 2023-10-01", DATE_FORMAT_ERROR, DATE_FORMAT_ERROR),
    ("2023-10-01\n", DATE_FORMAT_ERROR, DATE_FORMAT_ERROR),
    ("２０２３-10-01", DATE_FORMAT_ERROR, DATE_FORMAT_ERROR),
    ("2023-13-01", "Invalid month value", INVALID_DATE_ERROR),
    ("0000-00-00", "Invalid month value", INVALID_DATE_ERROR),
    ("0000-01-00", "Invalid date: year 0 is out of range", INVALID_DATE_ERROR),
    ("2023-10-00", "Invalid date: day is out of range for month", INVALID_DATE_ERROR),
    ("2023-02-30", date(2023, 2, 28), INVALID_DATE_ERROR),
    ("2023-04-99", date(2023, 4, 30), INVALID_DATE_ERROR),
    ("2023-10-27", date(2023, 10, 27), date(2023, 10, 27)),
    ("2023-10-28", date(2023, 10, 31), date(2023, 10, 28)),
    ("2024-02-28", date(2024, 2, 29), date(2024, 2, 28)),
    ("2024-06-29", "Date 2024-06-30 is later than allowed maximum (MAX_DATE)", TODAY),
    (
        "2025-10-01",
        "Date 2025-10-01 is later than allowed maximum (MAX_DATE)",
        date(2025, 10, 1),
    ),
]


def repaired(requests):
    return normalize_periods(requests, today=TODAY)


def run_date_check(spark, check, date_texts):
    """Return the period or failure reason for each date string, in input order."""
    request_rows = [
        (i, None, text, None, LOADED_AT) for i, text in enumerate(date_texts)
    ]
    rows = sorted(
        check(create_input_df(spark, "requests", request_rows)).collect(),
        key=lambda row: row.request_id,
    )
    assert all(
        (row.status == "OK") == (row.reason is None) == bool(row.period) for row in rows
    )
    return [row.reason or row.period for row in rows]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_first_failed_rule_determines_reason(spark, ansi):
    date_texts, expected_normalized, expected_strict = map(
        list, zip(*CASES, strict=True)
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert run_date_check(spark, repaired, date_texts) == expected_normalized
        assert run_date_check(spark, validate_dates, date_texts) == expected_strict


def test_date_rules_match_calendar_for_edge_case_years(spark):
    date_parts = list(
        product([1, 1500, 1582, 1900, 2000, 2023], range(1, 13), range(1, 100))
    )
    date_texts = [f"{year:04}-{month:02}-{day:02}" for year, month, day in date_parts]
    results = run_date_check(spark, repaired, date_texts), run_date_check(
        spark, validate_dates, date_texts
    )
    for (year, month, day), period, strict_result in zip(
        date_parts, *results, strict=True
    ):
        last_day = calendar.monthrange(year, month)[1]
        assert period == date(year, month, day if day < 28 else last_day)
        assert strict_result == (
            date(year, month, day) if day <= last_day else INVALID_DATE_ERROR
        )


date_like_text = strategies.from_regex(
    r"[0-2][0-9]{3}-[01][0-9]-[0-9]{2}", fullmatch=True
)


@hypothesis_settings(max_examples=5, deadline=None, database=None)
@given(strategies.lists(date_like_text | strategies.text(), min_size=20))
def test_normalization_handles_any_text_and_is_idempotent(spark, texts):
    periods = [
        result
        for result in run_date_check(spark, repaired, texts)
        if isinstance(result, date)
    ]
    assert (
        run_date_check(spark, repaired, [period.isoformat() for period in periods])
        == periods
    )


def test_routing_treats_only_null_arguments_as_omitted(spark):
    arguments = [(None, "Cash"), ("PF1", None), ("", None), (" ", "")]
    request_rows = [
        (i, portfolio, "bad", field, LOADED_AT)
        for i, (portfolio, field) in enumerate(arguments)
    ]
    routed = (
        route_requests(create_input_df(spark, "requests", request_rows))
        .orderBy("request_id")
        .collect()
    )
    assert [(row.drill_level, row.financial_field) for row in routed] == [
        ("portfolio", None),
        ("field", None),
        ("field", None),
        ("account", ""),
    ]
