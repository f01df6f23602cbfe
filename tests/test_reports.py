"""Test the reports and their entry points against manually calculated results."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests.small_tables import LOADED_AT, MONTH_END, PERIOD, SMALL_TABLES, TODAY
from tests.support import row_multiset, create_books, create_input_df
from tieout import drill_down
from tieout.plans import calls, reports

EXPECTED_SUMMARY = [
    ("Portfolio123", "Core", "MP1", "EUR", Decimal("872.01"), 95, Decimal("777.01")),
    ("Portfolio123", "Core", "MP1", "USD", Decimal("872.01"), 730, Decimal("142.01")),
    ("Portfolio456", "Credit", "MP2", "", 500, 0, 500),
    ("Portfolio900", "Mirror", "MP2", "", 500, 0, 500),
]
EXPECTED_FIELDS = [
    ("Book Value", Decimal("800.01"), 800, Decimal("0.01")),
    ("Accrued Interest - Asset", 30, 30, 0),
    ("Accrued Interest - Income", -30, 30, 0),
    ("Unrealized Gain/Loss - Asset", -12, -10, 2),
    ("unrealized gain/loss - income", 0, -10, -10),
    ("Fees", 7, 0, 7),
]
EXPECTED_EMPTY_FIELDS = [
    ("book value", 0, 0, 0),
    ("accrued interest - income", 0, 0, 0),
    ("accrued interest - asset", 0, 0, 0),
    ("unrealized gain/loss - income", 0, 0, 0),
    ("unrealized gain/loss - asset", 0, 0, 0),
]
EXPECTED_DETAIL = [("1000", "Bonds", Decimal("1000.005")), ("1010", "Loans", -200)]
MAX_DATE_ERROR = "Date 2025-10-01 is later than allowed maximum (MAX_DATE)"


def expected_failure_rows(reason):
    return [("FAILED", reason)]


@pytest.mark.parametrize(
    ("portfolio", "date_text", "field", "expected"),
    [
        ("Portfolio123", "2023-10-01", "Book Value", EXPECTED_DETAIL),
        (None, "2023-10-01", "Book Value", EXPECTED_SUMMARY),
        ("Portfolio123", "2023-10-01", None, EXPECTED_FIELDS),
        ("Unknown", "2023-10-01", "Book Value", []),
        ("Portfolio123", "2023-10-01", "", []),
        ("Unlisted", "2023-10-01", None, EXPECTED_EMPTY_FIELDS),
        ("", "2023-10-01", None, EXPECTED_EMPTY_FIELDS),
        # Synthetic SQL injection attempt.
        ("x' OR '1'='1", "2023-10-01", "x' OR '1'='1", []),
        (
            "Portfolio123",
            "01-10-2023",
            None,
            expected_failure_rows("Invalid date format, expected YYYY-MM-DD"),
        ),
        (
            "Portfolio123",
            None,
            "Book Value",
            expected_failure_rows("Input date is NULL or empty"),
        ),
        (None, "2025-10-01", None, expected_failure_rows(MAX_DATE_ERROR)),
        (
            None,
            "2023-10-27",
            None,
            expected_failure_rows("No runid found for period 2023-10-27"),
        ),
        (
            None,
            "1582-10-10",
            None,
            expected_failure_rows("No runid found for period 1582-10-10"),
        ),
    ],
)
def test_drill_down(small_books, portfolio, date_text, field, expected):
    assert row_multiset(
        drill_down(small_books, portfolio, date_text, field, TODAY)
    ) == Counter(expected)


def test_drill_down_schema_depends_on_result_type(small_books):
    failed_df = drill_down(small_books, None, "soon", None, TODAY)
    empty_df = drill_down(small_books, "Unknown", "2023-10-01", "Book Value", TODAY)
    assert failed_df.columns == ["status", "reason"]
    assert empty_df.columns == ["account_number", "account_description", "value"]


def test_lazy_reports_resolve_latest_run(small_books):
    assert row_multiset(
        reports.portfolio_reconciliation(small_books, PERIOD)
    ) == Counter(EXPECTED_SUMMARY)
    assert row_multiset(
        reports.field_reconciliation(small_books, "Portfolio123", PERIOD)
    ) == Counter(EXPECTED_FIELDS)
    detail = reports.account_detail(small_books, "Portfolio123", PERIOD, "Book Value")
    assert row_multiset(detail) == Counter(EXPECTED_DETAIL)


def test_missing_run_can_return_empty_result_instead_of_failing(small_books):
    df = calls.field_reconciliation(
        small_books, "Portfolio123", "2023-10-27", TODAY, False
    )
    assert df.columns[0] == "financial_field"
    assert df.collect() == []


@pytest.mark.parametrize(
    "report",
    [reports.portfolio_reconciliation, reports.current_portfolio_reconciliation],
)
def test_summaries_are_sorted_with_nulls_last(spark, small_books, report):
    portfolio_rows = [(None, "MP1", "No number"), *reversed(SMALL_TABLES["portfolios"])]
    books = small_books.replace(
        portfolios=create_input_df(spark, "portfolios", portfolio_rows)
    )
    numbers = [row.portfolio_number for row in report(books, PERIOD).collect()]
    assert numbers == [*sorted(filter(None, numbers)), None]


def test_current_summary_sums_all_runs_and_accepts_padded_keys(small_books):
    assert row_multiset(
        reports.current_portfolio_reconciliation(small_books, PERIOD)
    ) == Counter(
        [
            (
                "Portfolio123",
                "Core",
                "MP1",
                "EUR",
                Decimal("1772.01"),
                95,
                Decimal("1677.01"),
            ),
            (
                "Portfolio123",
                "Core",
                "MP1",
                "USD",
                Decimal("1772.01"),
                730,
                Decimal("1042.01"),
            ),
            ("Portfolio456", "Credit", "MP2", "USD", 500, 480, 20),
            ("Portfolio789", "Closed", "MP3", "USD", 70, 70, 0),
            ("Portfolio900", "Mirror", "MP2", "", 500, 0, 500),
        ]
    )


def test_account_lookup_reads_all_runs_without_normalizing_date(small_books):
    lines = calls.account_lookup(small_books, "1000", "2023-10-01")
    assert sorted(row.value for row in lines.collect()) == [
        70,
        500,
        900,
        Decimal("1000.005"),
    ]
    for arguments in [
        ("1000", "2023-10-28"),
        ("1000", "2999-01-01"),
        (None, "2023-10-01"),
    ]:
        assert calls.account_lookup(small_books, *arguments).collect() == []
    failed_df = calls.account_lookup(small_books, "1000", "2023-02-30")
    assert failed_df.collect() == expected_failure_rows("Invalid date")


@pytest.mark.parametrize(
    ("portfolio", "date_text", "expected"),
    [
        ("Portfolio123", "2023-10-01", [("Portfolio123", "Core", Decimal("854.005"))]),
        ("Portfolio123", "2023-10-28", [("Portfolio123", "Core", 1100)]),
        ("Portfolio789", "2023-10-01", []),
        (None, "2023-10-01", []),
        ("Portfolio123", "2023-13-01", expected_failure_rows("Invalid month value")),
    ],
)
def test_portfolio_balance(small_books, portfolio, date_text, expected):
    assert (
        calls.portfolio_balance(small_books, portfolio, date_text, TODAY).collect()
        == expected
    )


def test_large_portfolio_balance_includes_all_products(spark):
    products = [f"MP{number}" for number in range(250)]
    books = create_books(
        spark,
        portfolios=[("Wide", product, None) for product in products],
        ledger=[
            (PERIOD, 1, "1000", product, 1, LOADED_AT)
            for product in [*products, "Other"]
        ],
    )
    balance = calls.portfolio_balance(books, "Wide", "2023-10-01", TODAY)
    assert balance.collect() == [("Wide", None, len(products))]


def test_portfolio_totals_sum_all_runs(small_books):
    totals = calls.portfolio_totals(small_books, "2023-10-01").collect()
    assert {row.portfolio_number: row.total_value for row in totals} == {
        "Portfolio123": Decimal("1754.005"),
        "Portfolio456": 500,
        "Portfolio789": 70,
        "Portfolio900": 500,
    }
    assert calls.portfolio_totals(
        small_books, "2023-02-30"
    ).collect() == expected_failure_rows("Invalid date")


def test_latest_run_is_selected_per_period(small_books):
    lines = reports.latest_account_balances(small_books)
    assert row_multiset(lines, ["period", "run_id"]) == {
        (PERIOD, 2): 8,
        (MONTH_END, 1): 1,
    }


def test_today_defaults_to_current_date(spark, small_books):
    today = spark.sql("SELECT current_date()").first()[0]
    lines = [
        (day, 1, "1000", "MP1", day.year, LOADED_AT)
        for day in (today, date(2001, 1, 31))
    ]
    books = small_books.replace(ledger=create_input_df(spark, "ledger", lines))
    assert [row.value for row in reports.current_client_balances(books).collect()] == [
        today.year
    ]
    assert drill_down(books, None, f"{today.year + 1}-01-15").first().status == "FAILED"
