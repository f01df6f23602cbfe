"""Test that published views and functions match their reports and read sources at query time."""

from datetime import date
from decimal import Decimal

import pytest

from tests.awkward_tables import DATE_STRINGS
from tests.small_tables import LOADED_AT, MONTH_END, PERIOD, SMALL_TABLES, TODAY
from tests.support import (
    row_multiset,
    append_data_file,
    create_input_df,
    stopped_before_commit,
)
from tieout import Books, Source
from tieout.catalog.publish import (
    publish_calls,
    publish_functions,
    publish_views,
    snapshot_portfolios,
)
from tieout.jobs import publishing
from tieout.plans import reports, requests
from tieout.workflows.stored_books import store_books

CLOSE_DATE = date(2024, 2, 29)
DATE_WITHOUT_RUN = date(2024, 4, 15)


def call_table_function(spark, name, *args):
    return spark.sql(f"SELECT * FROM {name}({', '.join('?' * len(args))})", list(args))


def assert_same_report(published_df, report_df):
    assert published_df.dtypes == report_df.dtypes
    assert row_multiset(published_df) == row_multiset(report_df)


def test_views_match_reports(spark, awkward_books):
    publish_views(awkward_books, CLOSE_DATE)
    for name, args in [
        ("latest_account_balances", ()),
        ("current_client_balances", (CLOSE_DATE,)),
        ("current_portfolio_reconciliation", (CLOSE_DATE,)),
    ]:
        assert_same_report(
            spark.table(name), getattr(reports, name)(awkward_books, *args)
        )


def test_table_functions_match_reports(spark, awkward_books):
    publish_functions(awkward_books)
    for name, *args in [
        ("account_detail", "PF'4", CLOSE_DATE, "Book Value"),
        ("field_reconciliation", "PF0000001", CLOSE_DATE),
        ("field_reconciliation", "PF3", CLOSE_DATE),
        ("field_reconciliation", "PF0000001", DATE_WITHOUT_RUN),
        ("portfolio_reconciliation", CLOSE_DATE),
        ("account_lookup", "0011000010", DATE_WITHOUT_RUN),
        ("portfolio_balance", "PF2", CLOSE_DATE),
        ("portfolio_totals", CLOSE_DATE),
    ]:
        report_df = getattr(reports, name)(awkward_books, *args)
        assert_same_report(call_table_function(spark, name, *args), report_df)
    assert (
        call_table_function(spark, "account_lookup", None, CLOSE_DATE).collect() == []
    )
    assert (
        call_table_function(spark, "portfolio_balance", None, CLOSE_DATE).collect()
        == []
    )
    assert call_table_function(spark, "portfolio_totals", None).collect() == []


def test_permanent_reports_use_latest_data_and_current_date(spark, tmp_path):
    for name, rows in SMALL_TABLES.items():
        append_data_file(tmp_path, name, rows)
    books = Books.open(spark, str(tmp_path))
    spark.sql("CREATE SCHEMA finance")
    publish_views(books, PERIOD, schema="finance")
    assert spark.table("finance.current_client_balances").count() == 12

    publish_views(books, schema="finance")
    publish_functions(books, schema="finance")
    (definition,) = spark.sql(
        "SHOW CREATE TABLE finance.current_client_balances"
    ).first()
    assert "current_date()" in definition
    assert spark.table("finance.current_client_balances").count() == 0

    today = spark.sql("SELECT current_date()").first()[0]
    append_data_file(tmp_path, "ledger", [(today, 1, "1000", "MP1", 42, LOADED_AT)])
    assert spark.table("finance.current_client_balances").first().value == 42
    other_session = spark.newSession()
    other_session.sql("USE finance")
    assert (
        call_table_function(other_session, "account_lookup", "1000", today)
        .first()
        .value
        == 42
    )


def test_sql_calls_return_status_and_result_rows(spark, small_books):
    def call_drill_down(*args):
        rows = call_table_function(spark, "call_drill_down", *args).collect()
        (call_status,) = [row[1:6] for row in rows if row.row_type == "call"]
        result_rows = [row for row in rows if row.row_type == "answer"]
        return *call_status, sorted(
            row.value or row.ledger_total for row in result_rows
        )

    publish_calls(small_books, TODAY)
    portfolio = "Portfolio123"
    date_text = "2023-10-01"
    field = "Book Value"
    ok_status = (PERIOD, 2, "OK", None)
    format_error = "Invalid date format, expected YYYY-MM-DD"
    max_date_error = "Date 2025-10-01 is later than allowed maximum (MAX_DATE)"
    assert call_drill_down(portfolio, date_text, field) == (
        "account",
        *ok_status,
        [-200, Decimal("1000.005")],
    )
    assert call_drill_down(portfolio, "01-10-2023", field) == (
        "account",
        None,
        None,
        "FAILED",
        format_error,
        [],
    )
    assert call_drill_down(portfolio, "2025-10-01", field) == (
        "account",
        None,
        None,
        "FAILED",
        max_date_error,
        [],
    )
    assert call_drill_down(None, date_text, field) == (
        "portfolio",
        *ok_status,
        [500, 500, *[Decimal("872.01")] * 2],
    )
    assert call_drill_down(portfolio, date_text, None) == (
        "field",
        *ok_status,
        [-30, -12, 0, 7, 30, Decimal("800.01")],
    )
    assert call_drill_down("' OR ''='", date_text, field) == ("account", *ok_status, [])

    balance_df = call_table_function(
        spark, "call_portfolio_balance", portfolio, "2023-10-28"
    )
    assert row_multiset(balance_df, ["period", "total_balance"]) == {
        (MONTH_END, None): 1,
        (MONTH_END, 1100): 1,
    }
    assert row_multiset(
        call_table_function(spark, "call_portfolio_totals", "2023-10-28"), ["status"]
    ) == {("OK",): 1}
    lookup_df = call_table_function(spark, "call_account_lookup", "1000", "2023-02-30")
    assert row_multiset(lookup_df, ["reason"]) == {("Invalid date",): 1}


def test_sql_date_validation_matches_request_jobs(spark, awkward_books):
    publish_calls(awkward_books, TODAY)
    # Spark cannot push down a Parquet filter on a date skipped by the 1582 Gregorian calendar reform.
    date_strings = set(DATE_STRINGS) - {"1582-10-10"}
    dates_df = spark.createDataFrame(
        [(text,) for text in date_strings], "date_text string"
    )
    for name, validated_df in {
        "check_date": requests.validate_dates(dates_df),
        "check_period": requests.resolve_runs(dates_df, awkward_books.ledger, TODAY),
    }.items():
        for expected in validated_df.toArrow().to_pylist():
            result_df = call_table_function(spark, name, expected.pop("date_text"))
            assert result_df.toArrow().to_pylist() == [expected]


def test_reports_over_stored_books_read_only_latest_commit(
    spark, small_books, tmp_path
):
    def store_ledger(*amounts):
        lines = [(PERIOD, 1, "1000", "MP1", amount, LOADED_AT) for amount in amounts]
        store_books(
            small_books.replace(ledger=create_input_df(spark, "ledger", lines)),
            str(tmp_path),
        )

    def read_balances():
        return sorted(
            row.value for row in spark.table("latest_account_balances").collect()
        )

    store_ledger()
    publish_views(small_books.replace(ledger=Source(str(tmp_path), format="store")))
    assert read_balances() == []
    store_ledger(1, 2)
    with stopped_before_commit():
        store_ledger(3)
    assert read_balances() == [1, 2]
    store_ledger(4)
    assert read_balances() == [4]


def test_publishing_to_schema_preserves_current_database(spark, small_dir):
    session = spark.newSession()
    session.sql("CREATE SCHEMA `2024`")
    controls_df = publishing.publish_functions(
        session, small_dir, "2024", PERIOD, "Portfolio123"
    )
    assert (
        row_multiset(controls_df, ["report_name", "row_count"])[
            "field_reconciliation", 6
        ]
        == 1
    )
    assert session.catalog.currentDatabase() == "default"


def test_rejects_source_not_addressable_from_sql(small_books):
    csv_source = Source("/exports/ledger", format="csv", options={"header": "true"})
    with pytest.raises(ValueError, match="ledger"):
        publish_views(small_books.replace(ledger=csv_source))


def test_first_snapshot_is_reused_and_can_replace_portfolio_mapping(
    spark, small_books, tmp_path
):
    append_data_file(tmp_path, "portfolios", SMALL_TABLES["portfolios"])
    snapshot_portfolios(Books.open(spark, str(tmp_path)).portfolios, "map_at_start")
    (tmp_path / "portfolios.parquet" / "part-0.parquet").write_text(
        "no longer readable"
    )
    reused_snapshot_df = snapshot_portfolios(
        small_books.portfolios.limit(0), "map_at_start"
    )

    assert (
        row_multiset(reused_snapshot_df)
        == row_multiset(spark.table("map_at_start"))
        == row_multiset(small_books.portfolios)
    )
    snapshot_totals_df = reports.portfolio_totals(
        small_books.replace(portfolios="map_at_start"), PERIOD
    )
    assert row_multiset(snapshot_totals_df) == row_multiset(
        reports.portfolio_totals(small_books, PERIOD)
    )
